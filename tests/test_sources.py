"""Tests for schema enforcement on read and for idempotent, crash-safe table writes."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error, spark_partition_id
from pyspark.sql.readwriter import DataFrameWriter

from carrel.session import materialize, new_scratch_path
from carrel.sources import Library, Output, VersionedTable
from carrel.sources.formats import FORMAT_OPTIONS
from carrel.sources.schemas import SchemaMismatch
from tests.support import SimulatedCrash, assert_same_table, rows, stopping_at


@pytest.mark.parametrize(
    "stored", ["line_id int, line string", "line_id long, text string"]
)
def test_schema_mismatch_is_rejected(spark, tmp_path, stored):
    spark.createDataFrame([(1, "a")], stored).write.parquet(
        str(tmp_path / "server_lines.parquet")
    )
    with pytest.raises(SchemaMismatch, match="should be"):
        Library(spark, str(tmp_path)).raw("server_lines")


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_passages_match_across_file_formats(spark, awkward, tmp_path, file_format):
    original = Library(spark, awkward)
    path = tmp_path / f"entry_records.{file_format}"
    original.raw("entry_records").write.save(
        str(path), file_format, **FORMAT_OPTIONS[file_format]
    )
    assert_same_table(
        Library(spark, str(tmp_path)).passages.toArrow(), original.passages.toArrow()
    )


def test_json_type_mismatch_fails_job(spark, tmp_path):
    (tmp_path / "server_lines.json").write_text('{"line_id": "seven"}')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        Library(spark, str(tmp_path)).raw("server_lines").collect()


def test_materialize_truncates_lineage_using_checkpoint_dir(spark):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    df = materialize(spark.range(10).mapInPandas(count_rows, "id long"))
    spark.catalog.clearCache()
    assert df.count() == rows_computed.value == 10
    assert new_scratch_path(spark).startswith(spark.sparkContext.getCheckpointDir())


class TestVersionedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return VersionedTable(
            spark, str(tmp_path), "id bigint, value string", ["id"], max_folders=2
        )

    @pytest.fixture
    def batch(self, spark):
        return lambda start, end, value: spark.range(start, end).withColumn(
            "value", lit(value)
        )

    def test_upserts_deletes_and_compaction(self, table, batch):
        assert rows(table.read()) == []
        table.replace("first", batch(0, 3, "old"))
        table.upsert("second", batch(2, 4, "new"), removed=batch(1, 3, "gone"))
        expected = [(0, "old"), (2, "new"), (3, "new")]
        assert rows(table.read()) == expected
        table.upsert("third", batch(3, 4, "new"))
        assert rows(table.read()) == expected
        assert len({Path(file).parent for file in table.read().inputFiles()}) == 1

    def test_replayed_batch_is_ignored(self, table, batch):
        table.upsert("only", batch(0, 1, "original"))
        table.upsert("only", batch(0, 2, "replayed"))
        assert (table.batches(), rows(table.read())) == (["only"], [(0, "original")])

    def test_uncommitted_batch_is_invisible_and_can_be_retried(self, table, batch):
        table.replace("first", batch(0, 1, "old"))
        with stopping_at("00000001"):
            table.upsert("second", batch(0, 5, "lost"))
        assert rows(table.read()) == [(0, "old")]
        table.upsert("second", batch(1, 2, "new"))
        assert rows(table.read()) == [(0, "old"), (1, "new")]


class TestPartitionMerge:
    @pytest.fixture
    def load(self, spark, tmp_path):
        def merge(*records):
            df = spark.createDataFrame(list(records), "id long, part string, value int")
            return rows(
                Output(spark, str(tmp_path)).merge(
                    "log", df, key="id", partition="part"
                )
            )

        return merge

    def test_preserves_existing_rows_and_unaffected_partitions(self, load, tmp_path):
        load((1, "a", 0), (2, "a", 0), (3, "b", 0))
        original_files = sorted((tmp_path / "log/part=b").iterdir())
        assert load((2, "a", 1), (4, "a", 1)) == [
            (1, "a", 0),
            (2, "a", 1),
            (3, "b", 0),
            (4, "a", 1),
        ]
        assert sorted((tmp_path / "log/part=b").iterdir()) == original_files

    def test_crash_during_partition_overwrite_loses_no_data(
        self, load, tmp_path, monkeypatch
    ):
        load((1, "a", 0))

        def delete_partition_and_crash(*_):
            shutil.rmtree(tmp_path / "log/part=a")
            raise SimulatedCrash

        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(DataFrameWriter, "partitionBy", delete_partition_and_crash)
            load((2, "a", 0))
        assert load((2, "a", 0)) == [(1, "a", 0), (2, "a", 0)]


def test_csv_log_is_split_across_partitions(spark, tmp_path):
    lines = [
        "record_id,user_id,ts,gate,direction,logged_at",
        *(f"{n},7,,{'g' * 60},in," for n in range(150_000)),
    ]
    (tmp_path / "entry_records.csv").write_text("\r\n".join(lines))
    partition_counts = (
        Library(spark, str(tmp_path))
        .raw("entry_records")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        len(partition_counts) > 1
        and sum(size for _, size in partition_counts) == 150_000
    )


def test_failed_replace_preserves_existing_output(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    output.replace("report", spark.range(2))
    with pytest.raises(Exception, match="on purpose"):
        output.replace(
            "report",
            spark.range(1).select(raise_error("on purpose").cast("long").alias("id")),
        )
    assert rows(spark.read.parquet(output.path("report"))) == [(0,), (1,)]
    assert rows(output.replace("report", spark.range(5, 6))) == [(5,)]
