"""The co-authorship graph, in which an edge connects two scholars who wrote a paper together."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    max_by,
    stack,
    struct,
    when,
)

from carrel.operators.joins import join_totals
from carrel.operators.pairs import member_pairs
from carrel.operators.products import Excluding
from carrel.session import materialize, materialize_with_stats
from carrel.sources import Library, Output

PAIR_COLUMNS = ["scholar_id", "partner_id"]
# Papers with at least this many authors use implicit cliques to avoid enumerating every author pair.
CROWD_SIZE = 200


def coauthor_network(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write `collaborations`: one row per co-author pair, with their paper count and first and last publication year.

    `fractional_weight` weights each paper by 1/(authors - 1), so one large team does not outweigh many small ones.
    """
    edges = (
        member_pairs(
            Collaborations(Library(spark, data_dir).authorships).bylines,
            "paper_id",
            "scholar_id",
            "authors",
        )
        .groupBy(col("a").alias("scholar_a"), col("b").alias("scholar_b"))
        .agg(
            count("*").alias("papers"),
            F.sum(1 / (col("authors") - 1)).alias("fractional_weight"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    return Output(spark, out_dir).replace("collaborations", edges)


class Collaborations:
    """Views of the co-authorship graph built from `authorships`. Cached views are materialised on first use.

    A paper with n authors produces n(n-1)/2 edges. To avoid this quadratic growth, authors who have the same largest
    paper form an implicit clique (`crowd`) if that paper is large, i.e. has at least CROWD_SIZE authors. Edges within
    a clique are implicit, however many papers its members share, and are aggregated per clique. Weights from large
    papers are aggregated per paper. All other edges are stored explicitly.
    """

    def __init__(self, authorships: DataFrame):
        self.authorships = authorships

    @property
    def authors(self) -> DataFrame:
        """Distinct (paper_id, scholar_id) rows, excluding unmatched authors."""
        return self.authorships.select("paper_id", "scholar_id").dropna().distinct()

    @property
    def bylines(self) -> DataFrame:
        """Authorships of multi-author papers, with each paper's author count (`authors`) and `year`."""
        return join_totals(
            self.authors, self._papers.filter(col("authors") > 1), "paper_id"
        )

    @cached_property
    def fields(self) -> DataFrame:
        """Each author's number of `papers` per academic `field`."""
        papers = self.authorships.select("scholar_id", "field", "paper_id").dropna()
        return materialize(
            papers.groupBy("scholar_id", "field").agg(
                count_distinct("paper_id").alias("papers")
            )
        )

    @cached_property
    def crowds(self) -> DataFrame:
        """Clique memberships (scholar_id, crowd), where `crowd` is the id of the clique's paper."""
        largest_paper = max_by("paper_id", struct("authors", "paper_id")).alias("crowd")
        memberships = self._large_bylines.groupBy("scholar_id").agg(largest_paper)
        return materialize(memberships) if self._has_crowds else memberships

    @cached_property
    def neighbours(self) -> DataFrame:
        """Explicit edges in both directions.

        `papers` counts shared papers with fewer than CROWD_SIZE authors. `links` is 0 within a clique and 1 otherwise.
        """
        is_large = col("authors") >= CROWD_SIZE
        pairs = self._pairs_outside_crowds(self.bylines, self._large_bylines).groupBy(
            "a", "b"
        )
        pairs = self._with_same_crowd(
            pairs.agg(count_if(~is_large).alias("papers")), col("a"), col("b")
        )
        endpoints = stack(lit(2), "a", "b", "b", "a").alias(*PAIR_COLUMNS)
        return materialize_with_stats(
            pairs.select(
                endpoints, "papers", (~col("same_crowd")).cast("int").alias("links")
            )
        )

    @cached_property
    def degrees(self) -> DataFrame:
        """Each author's `degree` (edge count) and `strength` (degree weighted by shared papers)."""
        contributions = (
            self.neighbours.drop("partner_id")
            .union(self.crowd_mates.select("scholar_id", lit(0), "mates"))
            .union(self._large_bylines.select("scholar_id", col("authors") - 1, lit(0)))
            .union(
                self.authorships.select("scholar_id", lit(0), lit(0)).filter(
                    col("scholar_id").isNotNull()
                )
            )
        )
        aggregates = F.sum("links").alias("degree"), F.sum("papers").alias("strength")
        return materialize_with_stats(
            contributions.groupBy("scholar_id").agg(*aggregates)
        )

    @property
    def crowd_mates(self) -> DataFrame:
        """Clique memberships with `mates`, the number of other members in the clique."""
        return join_totals(
            self.crowds,
            self.crowds.groupBy("crowd").agg((count("*") - 1).alias("mates")),
            "crowd",
        )

    def gather(
        self, values: DataFrame, weight_col: str, own_weight: int = 0
    ) -> DataFrame:
        """Sum `values` (scholar_id, *keys, value) over each author's neighbours, weighted by 'papers' or 'links'."""
        keys = values.columns[1:-1]
        value_sum = F.sum("value").alias("value")
        factor = col(weight_col) + when(
            col("scholar_id") == col("partner_id"), own_weight
        ).otherwise(0)
        edges = join_totals(
            self._with_loops,
            values.withColumnRenamed("scholar_id", "partner_id"),
            "partner_id",
        )
        messages = edges.select(
            "scholar_id", *keys, (factor * col("value")).alias("value")
        )
        if self._has_crowds:
            memberships = (
                self.crowds
                if weight_col == "links"
                else self._large_bylines.drop("authors")
            )
            memberships = memberships.toDF("scholar_id", "pool")
            group_totals = (
                memberships.join(values, "scholar_id")
                .groupBy("pool", *keys)
                .agg(value_sum)
            )
            messages = messages.union(
                join_totals(memberships, group_totals, "pool").select(*values.columns)
            )
        return messages.groupBy("scholar_id", *keys).agg(value_sum)

    def strangers(self, pairs: DataFrame, one: Column, other: Column) -> DataFrame:
        """Filter `pairs` to non-adjacent scholars, excluding self-pairs."""
        edges = self.neighbours.select(*PAIR_COLUMNS).toDF("_one", "_other")
        candidates = pairs.join(
            edges, (one == col("_one")) & (other == col("_other")), "left_anti"
        )
        return self._apart(candidates, one, other)

    @property
    def only_strangers(self) -> Excluding:
        """A filter for scholar-to-scholar matching that excludes neighbours and self-pairs, like `strangers`."""
        return Excluding(
            self.neighbours,
            besides=lambda pairs: self._apart(pairs, col("query"), col("item")),
        )

    def new_links(self, future: "Collaborations") -> DataFrame:
        """Return the edges in `future` that are absent from this graph, with the smaller id first."""
        pairs = (
            self._pairs_outside_crowds(future.bylines, future.bylines)
            .select("a", "b")
            .distinct()
            .toDF(*PAIR_COLUMNS)
        )
        return self.strangers(pairs, *map(col, PAIR_COLUMNS))

    @property
    def _papers(self) -> DataFrame:
        aggregates = count_distinct("scholar_id").alias("authors"), F.min(
            "pub_year"
        ).alias("year")
        return self.authorships.groupBy("paper_id").agg(*aggregates)

    @cached_property
    def _has_crowds(self) -> bool:
        return not self._papers.filter(col("authors") >= CROWD_SIZE).isEmpty()

    @cached_property
    def _large_bylines(self) -> DataFrame:
        bylines = self.bylines.filter(col("authors") >= CROWD_SIZE).select(
            "scholar_id", "paper_id", "authors"
        )
        # limit(0) gives the optimiser a known-empty relation, so it can prune every clique-related step.
        return materialize_with_stats(bylines) if self._has_crowds else bylines.limit(0)

    @cached_property
    def _with_loops(self) -> DataFrame:
        """`neighbours` plus self-loops that subtract each author's own value from the paper and clique totals."""
        authors = self.degrees.join(
            self._large_bylines.groupBy("scholar_id").count(), "scholar_id", "left"
        ).fillna(0)
        self_loops = authors.select(
            "scholar_id", "scholar_id", -col("count"), -least("count", lit(1))
        )
        return self.neighbours.union(self_loops)

    def _pairs_outside_crowds(
        self, bylines: DataFrame, prunable_bylines: DataFrame
    ) -> DataFrame:
        """Return each paper's author pairs (a, b).

        For papers in `prunable_bylines`, skip the pairs within the paper's most common clique.
        """
        clique_counts = (
            prunable_bylines.join(self.crowds, "scholar_id")
            .groupBy("paper_id", "crowd")
            .count()
        )
        top_cliques = clique_counts.groupBy("paper_id").agg(
            max_by("crowd", struct("count", "crowd")).alias("commonest")
        )
        annotated = join_totals(
            bylines.join(self.crowds, "scholar_id", "left"),
            top_cliques,
            "paper_id",
            "left",
        )
        in_top_clique = coalesce(col("crowd") == col("commonest"), lit(False))
        return member_pairs(
            annotated, "paper_id", "scholar_id", "authors", in_top_clique
        )

    def _apart(self, pairs: DataFrame, one: Column, other: Column) -> DataFrame:
        flagged_pairs = self._with_same_crowd(pairs.filter(one != other), one, other)
        return flagged_pairs.filter(~col("same_crowd")).drop("same_crowd")

    def _with_same_crowd(
        self, pairs: DataFrame, one: Column, other: Column
    ) -> DataFrame:
        return (
            pairs.join(self.crowds.toDF("_one", "_crowd"), one == col("_one"), "left")
            .join(
                self.crowds.toDF("_other", "_other_crowd"),
                other == col("_other"),
                "left",
            )
            .withColumn(
                "same_crowd", coalesce(col("_crowd") == col("_other_crowd"), lit(False))
            )
            .select(*pairs.columns, "same_crowd")
        )
