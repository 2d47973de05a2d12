"""A library's source tables, read with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from carrel.functions.labels import label, label_or_unknown
from carrel.sources.folders import Folder
from carrel.sources.formats import FORMAT_OPTIONS, read_with_schema
from carrel.sources.records import (
    deduplicate_records,
    valid_passages,
    valid_sits,
    valid_visits,
)
from carrel.sources.schemas import declared_schema

# Maps each raw log to the cleaned table that its ingest job produces.
INGESTED_TABLES = {"entry_records": "passages", "seat_records": "sits"}


class Library:
    """Reads the tables in `data_dir`: files or directories named `<table>.parquet`, `<table>.csv` or `<table>.json`.

    `raw` returns a table as stored. The properties return cleaned views, in which labels are trimmed, lower-cased and
    null if blank. All are lazy, so a job reads only the columns that it uses.

    If a raw log is missing and its ingested table exists, that table is read instead and deduplication is skipped.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir)
        self._tables: dict[str, DataFrame] = {}
        self._ingested: set[str] = set()

    def raw(self, table: str) -> DataFrame:
        """Read the declared columns of `table`. Fails if the files do not match the schema."""
        if table not in self._tables:
            folder = Folder(self.spark, self.data_dir)
            file_format = next(
                (suffix for suffix in FORMAT_OPTIONS if f"{table}.{suffix}" in folder),
                "parquet",
            )
            name = f"{table}.{file_format}"
            if (
                name not in folder
                and table in INGESTED_TABLES
                and INGESTED_TABLES[table] in folder
            ):
                name = INGESTED_TABLES[table]
                self._ingested.add(table)
            path = f"{self.data_dir}/{name}"
            self._tables[table] = read_with_schema(
                self.spark, path, file_format, declared_schema(table)
            )
        return self._tables[table]

    def _labelled(self, table: str, *label_cols: str) -> DataFrame:
        return self.raw(table).withColumns({name: label(name) for name in label_cols})

    def _distinct(self, table: str, records: DataFrame) -> DataFrame:
        return records if table in self._ingested else deduplicate_records(records)

    @property
    def _all_passages(self) -> DataFrame:
        return valid_passages(self.raw("entry_records")).drop("direction")

    @property
    def patrons(self) -> DataFrame:
        """The patron registry, without names and card numbers, which no analysis needs."""
        return self._labelled("patrons", "gender", "college", "identity").drop(
            "card_no", "full_name"
        )

    @property
    def passages(self) -> DataFrame:
        """Gate entry and exit events, distinguished by `is_entry`."""
        return self._distinct("entry_records", self._all_passages.drop("gate"))

    @property
    def entries(self) -> DataFrame:
        """Gate entry events only."""
        return self._distinct(
            "entry_records", self._all_passages.filter("is_entry").drop("gate")
        )

    @property
    def gate_entries(self) -> DataFrame:
        """`entries` including the `gate` column."""
        return self._distinct("entry_records", self._all_passages.filter("is_entry"))

    @property
    def sits(self) -> DataFrame:
        """Completed seat sessions."""
        return self._distinct("seat_records", valid_sits(self.raw("seat_records")))

    @property
    def seats(self) -> DataFrame:
        """The seat inventory. Unchecked seats (null `usable`) default to usable."""
        return self._labelled("seat_inventory", "room").fillna(True, "usable")

    @property
    def calendar(self) -> DataFrame:
        """The academic calendar of term, exam and vacation periods."""
        return self.raw("academic_calendar").withColumn(
            "phase", label_or_unknown("phase")
        )

    @property
    def rooms(self) -> DataFrame:
        """The reading rooms and their opening hours."""
        return self.raw("rooms")

    @property
    def books(self) -> DataFrame:
        """The book catalogue."""
        return self._labelled("books", "doc_type", "language", "subject")

    @property
    def loans(self) -> DataFrame:
        """All loans, including anonymised loans and loans of books missing from the catalogue."""
        return self.raw("loans")

    @property
    def catalogued_loans(self) -> DataFrame:
        """Loans inner-joined to the book catalogue."""
        return self.loans.join(self.books, "book_id")

    @property
    def articles(self) -> DataFrame:
        """Articles on the library homepage."""
        return self._labelled("articles", "column_name", "language")

    @property
    def visits(self) -> DataFrame:
        """Article view and click events."""
        return deduplicate_records(valid_visits(self.raw("access_log")).drop("action"))

    @property
    def scholars(self) -> DataFrame:
        """The scholar database."""
        return self._labelled("scholars", "dept", "inst")

    @property
    def authorships(self) -> DataFrame:
        """One row per author listed on a paper; may contain duplicates and null scholars."""
        return self._labelled("authorships", "field")
