"""Audits of how much a patron's gender, college and identity disclose about their borrowing.

Patrons who share these quasi-identifiers form an equivalence class. The sensitive attribute is a patron's most
borrowed category.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    exp,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from carrel.functions.labels import UNKNOWN, most_frequent
from carrel.functions.numbers import comparable, entropy, share_of_group
from carrel.session import materialize
from carrel.sources import Library, Output

QUASI_IDENTIFIERS = ["gender", "college", "identity"]
SENSITIVE_ATTRIBUTE = "top_doc_type"
# Default thresholds for k-anonymity, l-diversity and t-closeness.
MIN_CLASS_SIZE = 5
MIN_DIVERSITY = 2
MAX_DISTANCE = 0.2


class PrivacyViolation(RuntimeError):
    """Raised when a table fails its pre-publication privacy check."""


def k_anonymity_l_diversity_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    k: int = MIN_CLASS_SIZE,
    l: int = MIN_DIVERSITY,
) -> DataFrame:
    """Check each equivalence class for k-anonymity and l-diversity; write `anonymity_audit` and `anonymity_summary`."""
    counts = (
        reading_habits(Library(spark, data_dir))
        .groupBy(*QUASI_IDENTIFIERS, SENSITIVE_ATTRIBUTE)
        .count()
    )
    audit = equivalence_class_metrics(materialize(counts), QUASI_IDENTIFIERS).select(
        *QUASI_IDENTIFIERS,
        "class_size",
        (col("class_size") >= k).alias("k_ok"),
        "distinct_values",
        (col("distinct_values") >= l).alias("distinct_l_ok"),
        "entropy_l",
        (comparable("entropy_l") >= l).alias("entropy_l_ok"),
    )
    failure_counts = [
        F.sum(col("class_size") * (~col(f"{check}_ok")).cast("int")).alias(
            f"patrons_failing_{check}"
        )
        for check in ("k", "distinct_l", "entropy_l")
    ]
    summary = audit.agg(F.min("class_size").alias("smallest_class"), *failure_counts)
    out = Output(spark, out_dir)
    out.replace("anonymity_summary", summary)
    return out.replace("anonymity_audit", audit)


def t_closeness_audit(
    spark: SparkSession, data_dir: str, *, t: float = MAX_DISTANCE
) -> DataFrame:
    """Compute each equivalence class's earth mover's distance from the population, for top category and loan count."""
    patrons = reading_habits(Library(spark, data_dir))
    counts = materialize(
        patrons.groupBy(*QUASI_IDENTIFIERS, SENSITIVE_ATTRIBUTE, "volume").count()
    )
    is_t_close = comparable(greatest("category_distance", "volume_distance")) <= t
    return (
        equivalence_class_metrics(counts, QUASI_IDENTIFIERS)
        .join(_volume_distances(counts), QUASI_IDENTIFIERS)
        .select(
            *QUASI_IDENTIFIERS,
            "class_size",
            "category_distance",
            "volume_distance",
            is_t_close.alias("t_ok"),
        )
    )


def reading_habits(library: Library) -> DataFrame:
    """Return each patron's attributes, `top_doc_type` ('none' without a catalogued loan) and loan count (`volume`)."""
    loans = library.loans.join(
        library.books.fillna(UNKNOWN, "doc_type"), "book_id", "left"
    )
    loan_stats = loans.groupBy("user_id").agg(
        most_frequent("doc_type").alias(SENSITIVE_ATTRIBUTE), count("*").alias("volume")
    )
    patrons = library.patrons.fillna(UNKNOWN, QUASI_IDENTIFIERS)
    return patrons.join(loan_stats, "user_id", "left").fillna(
        {SENSITIVE_ATTRIBUTE: "none", "volume": 0}
    )


def equivalence_class_metrics(
    counts: DataFrame, keys: Sequence[str], population: DataFrame | None = None
) -> DataFrame:
    """Compute size, diversity and distance from `population` for each class in `counts` (*keys, top_doc_type, count).

    `population` has the same schema and defaults to `counts`. Total variation distance (half the sum of absolute
    differences) equals the sum of positive differences, so values absent from a class need no rows.
    """
    population = counts if population is None else population
    population_size = population.agg(F.sum("count")).first()[0]
    overall_shares = population.groupBy(SENSITIVE_ATTRIBUTE).agg(
        (F.sum("count") / population_size).alias("overall_share")
    )
    return (
        counts.groupBy(*keys, SENSITIVE_ATTRIBUTE)
        .agg(F.sum("count").alias("count"))
        .join(overall_shares, SENSITIVE_ATTRIBUTE)
        .withColumn("share", share_of_group("count", *keys))
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("class_size"),
            count("*").cast("int").alias("distinct_values"),
            least(exp(entropy("share")), count("*")).alias("entropy_l"),
            F.sum(greatest(col("share") - col("overall_share"), lit(0.0))).alias(
                "category_distance"
            ),
        )
    )


def _volume_distances(counts: DataFrame) -> DataFrame:
    """Compute each equivalence class's ordered earth mover's distance for loan volume.

    n loans produce at most about sqrt(2n) distinct volumes, so the collected histogram stays small.
    """
    histogram = counts.groupBy("volume").agg(F.sum("count").alias("overall"))
    bins = histogram.agg(collect_list(struct("volume", "overall"))).scalar()
    grid = (
        counts.select(*QUASI_IDENTIFIERS)
        .distinct()
        .withColumn("steps", bins)
        .select("*", inline("steps"))
    )
    class_counts = counts.groupBy(*QUASI_IDENTIFIERS, "volume").agg(
        F.sum("count").alias("count")
    )
    share_diff = share_of_group("count", *QUASI_IDENTIFIERS) - share_of_group(
        "overall", *QUASI_IDENTIFIERS
    )
    return (
        grid.join(class_counts, [*QUASI_IDENTIFIERS, "volume"], "left")
        .fillna(0, "count")
        .withColumn("surplus", share_diff)
        .withColumn(
            "moved",
            F.abs(
                F.sum("surplus").over(
                    Window.partitionBy(*QUASI_IDENTIFIERS).orderBy("volume")
                )
            ),
        )
        .groupBy(*QUASI_IDENTIFIERS)
        .agg(
            (F.sum("moved") / greatest(count("*") - 1, lit(1))).alias("volume_distance")
        )
    )
