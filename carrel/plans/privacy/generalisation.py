"""Anonymisation by full-domain generalisation, and the information loss of each generalisation scheme."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    try_divide,
    when,
)

from carrel.functions.labels import UNKNOWN
from carrel.functions.numbers import comparable, sum_if, sum_columns
from carrel.functions.pseudonyms import DEMO_KEY, pseudonymize
from carrel.plans.privacy.audits import (
    MAX_DISTANCE,
    MIN_CLASS_SIZE,
    MIN_DIVERSITY,
    QUASI_IDENTIFIERS,
    SENSITIVE_ATTRIBUTE,
    PrivacyViolation,
    equivalence_class_metrics,
    reading_habits,
)
from carrel.session import materialize
from carrel.sources import Library, Output

ATTRIBUTES = [*QUASI_IDENTIFIERS, "birth_year"]
# Number of generalisation levels per attribute. Labels are kept or suppressed; birth year can also be binned by decade.
LEVELS = {"gender_level": 2, "college_level": 2, "identity_level": 2, "birth_level": 3}
SUPPRESSED_VALUE = "*"


class PrivacyCriteria(NamedTuple):
    """The k-anonymity, l-diversity and t-closeness thresholds that every released equivalence class must meet."""

    k: int
    l: int
    t: float

    def is_met(self) -> Column:
        """Return a predicate that checks a row of `equivalence_class_metrics` against all three thresholds."""
        is_t_close = comparable("category_distance") <= self.t
        return (
            (col("class_size") >= self.k)
            & (col("distinct_values") >= self.l)
            & is_t_close
        )


def anonymisation_loss_report(
    spark: SparkSession, data_dir: str, *, k: int = MIN_CLASS_SIZE
) -> DataFrame:
    """Report retained classes, suppressed patrons (in classes smaller than `k`) and discernibility for each scheme."""
    counts = (
        Library(spark, data_dir)
        .patrons.fillna(UNKNOWN, QUASI_IDENTIFIERS)
        .groupBy(*ATTRIBUTES)
        .count()
    )
    size = col("size")
    class_count = count_if(size >= k)
    suppressed_count = sum_if(size < k, size)
    return (
        _generalise(_expand_levels(counts))
        .groupBy(*LEVELS, *ATTRIBUTES)
        .agg(F.sum("count").alias("size"))
        .groupBy(*LEVELS, _generalisation_height())
        .agg(
            class_count.alias("classes"),
            suppressed_count.alias("suppressed"),
            try_divide(F.sum(size) - suppressed_count, class_count).alias(
                "mean_class_size"
            ),
            (sum_if(size >= k, size * size) + suppressed_count * F.sum(size)).alias(
                "discernibility"
            ),
        )
    )


def anonymised_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    key: str,
    k: int = MIN_CLASS_SIZE,
    l: int = MIN_DIVERSITY,
    t: float = MAX_DISTANCE,
    max_suppressed: float = 0.05,
) -> DataFrame:
    """Write `release`: pseudonymised patrons' favourite categories, minimally generalised to meet `k`, `l` and `t`.

    Failing equivalence classes are suppressed. The lowest levels that keep the suppressed fraction of patrons within
    `max_suppressed` are selected and recorded in `release_scheme`; if no scheme qualifies, both tables are empty.
    Returns the number of released patrons per class and category.
    """
    pseudo_id = pseudonymize("user_id", key)
    criteria = PrivacyCriteria(k, l, t)
    output = Output(spark, out_dir)
    patrons = materialize(
        reading_habits(Library(spark, data_dir)).select(
            "user_id", *ATTRIBUTES, SENSITIVE_ATTRIBUTE
        )
    )
    counts = materialize(patrons.groupBy(*ATTRIBUTES, SENSITIVE_ATTRIBUTE).count())
    class_metrics = materialize(
        equivalence_class_metrics(
            _generalise(_expand_levels(counts)), [*LEVELS, *ATTRIBUTES], counts
        )
    )
    scheme = materialize(_find_minimal_scheme(class_metrics, criteria, max_suppressed))
    selected_levels = scheme.first() or dict.fromkeys(LEVELS)

    patrons_with_levels = patrons.withColumns(
        {level: lit(selected_levels[level]).cast("int") for level in LEVELS}
    )
    retained = _generalise(patrons_with_levels).join(
        class_metrics.filter(criteria.is_met()), [*LEVELS, *ATTRIBUTES], "left_semi"
    )
    # Sort by pseudonym so that row order does not leak the user ids.
    release = materialize(
        retained.select(pseudo_id, *ATTRIBUTES, SENSITIVE_ATTRIBUTE).orderBy(
            "pseudo_id"
        )
    )
    verify_release(release, counts, criteria)
    output.replace("release_scheme", scheme)
    return (
        output.replace("release", release)
        .groupBy(*ATTRIBUTES, SENSITIVE_ATTRIBUTE)
        .agg(count("*").alias("patron_count"))
    )


def demo_anonymised_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `anonymised_release` with the public demo key. Never use this on real data."""
    return anonymised_release(spark, data_dir, key=DEMO_KEY)


def verify_release(
    release: DataFrame, population: DataFrame, criteria: PrivacyCriteria
) -> None:
    """Recompute class metrics from the rows to be published and raise `PrivacyViolation` if any class fails."""
    class_metrics = equivalence_class_metrics(
        release.groupBy(*ATTRIBUTES, SENSITIVE_ATTRIBUTE).count(),
        ATTRIBUTES,
        population,
    )
    if violation_count := class_metrics.filter(~criteria.is_met()).count():
        raise PrivacyViolation(
            f"{violation_count} classes of the release do not meet {criteria}"
        )


def _generalisation_height() -> Column:
    return sum_columns(col(level) for level in LEVELS).alias("height")


def _expand_levels(counts: DataFrame) -> DataFrame:
    for level, num_levels in LEVELS.items():
        counts = counts.withColumn(
            level, explode(sequence(lit(0), lit(num_levels - 1)))
        )
    return counts


def _generalise(df: DataFrame) -> DataFrame:
    """Generalise each row's attributes according to its level columns."""
    labels = {
        name: when(col(f"{name}_level") == 0, col(name)).otherwise(SUPPRESSED_VALUE)
        for name in QUASI_IDENTIFIERS
    }
    level = col("birth_level")
    year = col("birth_year")
    year_or_decade = (
        when(level == 0, year).otherwise(floor(year / 10) * 10).cast("string")
    )
    generalised_year = when(level == 2, SUPPRESSED_VALUE).otherwise(
        coalesce(year_or_decade, lit(UNKNOWN))
    )
    return df.withColumns({**labels, "birth_year": generalised_year})


def _find_minimal_scheme(
    class_metrics: DataFrame, criteria: PrivacyCriteria, max_suppressed: float
) -> DataFrame:
    schemes = class_metrics.groupBy(*LEVELS).agg(
        sum_if(~criteria.is_met(), col("class_size")).alias("suppressed"),
        F.sum("class_size").alias("patrons"),
    )
    return (
        schemes.filter(col("suppressed") / col("patrons") <= max_suppressed)
        .orderBy(_generalisation_height(), *LEVELS)
        .limit(1)
    )
