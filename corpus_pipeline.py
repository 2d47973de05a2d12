"""Pipeline that turns raw documents into packed training sequences.

Each stage in STAGES takes (spark, docs, sf_dir) and returns a DataFrame. All but the last preserve the input columns.
Nulls, ties and duplicate rows are handled as documented by each stage's operator. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from carrel.llm.exact_dedup import mark_exact_duplicates
from carrel.llm.frames import PassthroughFrame
from carrel.llm.jobs import read_table, pack_with_defaults, default_mix_targets
from carrel.llm.language_id import fit_language_model, has_letter, identify_languages
from carrel.llm.mixing import Mixer
from carrel.llm.near_dedup import drop_near_duplicates
from carrel.session import new_scratch_path


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or an ambiguous language, using a model trained on the documents' own labels.

    Documents do not need a label to pass the filter. If none are labelled, none are considered ambiguous.
    """
    passthrough = PassthroughFrame(docs, "text")
    predictions = identify_languages(passthrough.rows, fit_language_model(docs))
    return passthrough.restore(
        predictions.filter(has_letter("text") & ~col("ambiguous"))
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, ignoring ASCII case and keeping the document with the largest doc_id."""
    passthrough = PassthroughFrame(docs, "doc_id", "text")
    return passthrough.restore(mark_exact_duplicates(passthrough.rows).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates (5-word shingles, 0.8 similarity threshold), keeping the smallest doc_id per cluster."""
    passthrough = PassthroughFrame(docs, "doc_id", "text")
    return passthrough.restore(
        drop_near_duplicates(passthrough.rows, shingle_words=5, threshold=0.8)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents into shuffled shards using the default source mix. Each appears at most three times."""
    passthrough = PassthroughFrame(docs, "doc_id", "text", "source")
    mixer = Mixer(passthrough.rows)
    return passthrough.restore(
        mixer.draw(default_mix_targets(mixer.source_sizes), whole_documents=True)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return the segments of the packed training sequences, with their IDs."""
    return pack_with_defaults(docs)


STAGES = [
    ("language_id", keep_clear_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run STAGES on the `documents` table in `sf_dir` and return the final stage's output.

    Each stage's output is written as Parquet to `<out_dir>/<stage name>` and read back by the next stage. `out_dir`
    should be a new directory; it defaults to a scratch path in the session's shared directory.
    """
    out_dir = out_dir or new_scratch_path(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out_dir}/{name}")
        docs = spark.read.parquet(f"{out_dir}/{name}")
    return docs
