"""Data-parallel training with periodic model averaging (McMahan et al. 2017).

In each epoch, every task trains a copy of the weights on its own partition, and Spark averages the results.
A single Spark job therefore runs hundreds of gradient steps, and only weights leave the executors. Partitioning,
updates and averaging are deterministic, so task retries and resumed runs produce the same model.
"""

import hashlib
import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, pandas_udf, xxhash64

from carrel.functions.numbers import SCORE_DECIMALS, as_matrix
from carrel.learning.networks import Lstm, Network, Perceptron
from carrel.session import materialize
from carrel.sources.folders import Folder

ARCHITECTURES = {
    architecture.__name__: architecture for architecture in (Perceptron, Lstm)
}
LEARNING_RATE = 0.02
BATCH_SIZE = 128
# The partition count is about sqrt(rows / MIN_PARTITION_ROWS), so partitions grow in both number and size.
MIN_PARTITION_ROWS = 8192
# Tasks with few examples cycle through them until they have run this many gradient steps.
MIN_STEPS = 60
CHECKPOINT_FILE_TEMPLATE = "epoch-{:04d}.json"


@dataclass(frozen=True)
class Model:
    """A network, its weights and the number of completed training `epochs`."""

    network: Network
    weights: np.ndarray
    epochs: int = 0

    def predict(self, features: Column | str) -> Column:
        """Return an array column of predictions for the `features` array column."""

        @pandas_udf("array<double>")
        def predict_batch(rows: pd.Series) -> pd.Series:
            return pd.Series(
                list(
                    self.network.predict(self.weights, np.stack(rows)).round(
                        SCORE_DECIMALS
                    )
                )
            )

        return predict_batch(features)

    def save(self, folder: Folder) -> None:
        """Write a checkpoint for the current epoch to `folder`."""
        meta = {
            "architecture": type(self.network).__name__,
            "network": asdict(self.network),
            "epochs": self.epochs,
        }
        folder.write_text(
            CHECKPOINT_FILE_TEMPLATE.format(self.epochs),
            json.dumps({**meta, "weights": self.weights.tolist()}),
        )


def load_model(spark: SparkSession, path: str) -> Model | None:
    """Load the latest checkpoint from a training run's directory, or return None if there is none."""
    folder = Folder(spark, path)
    checkpoint_files = [name for name in folder.names() if name.endswith(".json")]
    if not checkpoint_files:
        return None
    state = json.loads(folder.read_text(checkpoint_files[-1]))
    return Model(
        ARCHITECTURES[state["architecture"]](**state["network"]),
        np.array(state["weights"]),
        state["epochs"],
    )


def train(
    network: Network,
    examples: DataFrame,
    path: str,
    epochs: int,
    seed: int = 0,
    count: int | None = None,
) -> Model:
    """Train on the `features` and `target` array columns. The remaining columns of `examples` form the row key.

    Each epoch is checkpointed under `path`, in a directory named by a hash of the examples and the network. Repeating
    a call resumes an interrupted run, while different data starts a new one.

    Pass the row `count`, if known, to avoid an extra materialisation just to count the examples.
    """
    spark = examples.sparkSession
    example_id = xxhash64(*examples.drop("features", "target").columns, lit(seed))
    array_cols = [col(name).cast("array<float>") for name in ("features", "target")]
    examples = examples.select(example_id.alias("example"), *array_cols)
    if count is None:
        examples = materialize(examples)
        count = examples.count()
    packed_df = materialize(
        _pack_batches(examples, shares=math.isqrt(count // MIN_PARTITION_ROWS) + 1)
    )
    digest = packed_df.agg(bit_xor("digest")).first()[0]
    run_dir = Folder(
        spark,
        f"{path}/{hashlib.sha256(repr((network, count, digest)).encode()).hexdigest()[:16]}",
    )
    model = load_model(spark, run_dir.path) or Model(
        network, network.initial_weights(seed)
    )
    while model.epochs < epochs:
        model = Model(
            network,
            _averaged_epoch(model, packed_df) if count else model.weights,
            model.epochs + 1,
        )
        model.save(run_dir)
    return model


def _pack_batches(examples: DataFrame, shares: int) -> DataFrame:
    """Split the examples into `shares` partitions, hashed and sorted by example ID, and pack each batch into one row.

    Every epoch reads all examples, and Spark transfers a few large values to Python much faster than many small rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrices = {
                name: [as_matrix(batch[name]).tobytes()]
                for name in ("features", "target")
            }
            digest = np.bitwise_xor.reduce(batch["digest"].to_numpy())
            yield pa.record_batch(
                {"rows": [len(batch)], **matrices, "digest": [digest]}
            )

    partitioned_df = examples.repartition(shares, "example").sortWithinPartitions(
        "example"
    )
    hashed_df = partitioned_df.select(
        "features", "target", xxhash64(*examples.columns).alias("digest")
    )
    return hashed_df.mapInArrow(
        pack, "rows long, features binary, target binary, digest long"
    )


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Yield the feature and target matrices from each row produced by `_pack_batches`."""
    for batch in batches:
        for num_rows, *matrices in zip(
            batch["rows"].to_pylist(), batch["features"], batch["target"], strict=True
        ):
            yield [
                np.frombuffer(matrix.as_buffer(), np.float32).reshape(num_rows, -1)
                for matrix in matrices
            ]


def _averaged_epoch(model: Model, examples: DataFrame) -> np.ndarray:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        optimiser = _Adam(model.weights, LEARNING_RATE / (1 + model.epochs / 2))
        rows = 0
        for features, targets in _unpack_batches(batches):
            for indices in _mini_batch_indices(
                len(targets), np.random.default_rng([model.epochs, rows])
            ):
                optimiser.step(
                    model.network.gradient(
                        optimiser.weights, features[indices], targets[indices]
                    )
                )
            rows += len(targets)
        size = len(model.weights)
        yield pa.record_batch(
            {
                "position": range(size),
                "weighted": optimiser.weights * rows,
                "rows": [rows] * size,
            }
        )

    local_weights = examples.mapInArrow(
        train_partition, "position long, weighted double, rows long"
    )
    # Sum as decimals because floating-point sums depend on the order of addition.
    weighted_mean = F.sum(col("weighted").cast("decimal(28,12)")).cast(
        "double"
    ) / F.sum("rows")
    return np.array(
        [
            weight
            for _, weight in sorted(
                local_weights.groupBy("position").agg(weighted_mean).collect()
            )
        ]
    )


def _mini_batch_indices(rows: int, rng: np.random.Generator) -> np.ndarray:
    num_steps = max(MIN_STEPS, -(-rows // BATCH_SIZE))
    return np.resize(rng.permutation(rows), (num_steps, min(rows, BATCH_SIZE)))


class _Adam:
    """Adam optimiser (Kingma and Ba 2015) with the paper's default decay rates."""

    def __init__(self, weights: np.ndarray, learning_rate: float):
        self.weights = weights.copy()
        self.rate = learning_rate
        self.steps, self.mean, self.square = 0, 0.0, 0.0

    def step(self, gradient: np.ndarray) -> None:
        self.steps += 1
        self.mean = 0.9 * self.mean + 0.1 * gradient
        self.square = 0.999 * self.square + 0.001 * gradient**2
        denominator = np.sqrt(self.square / (1 - 0.999**self.steps)) + 1e-8
        self.weights -= self.rate * self.mean / (1 - 0.9**self.steps) / denominator
