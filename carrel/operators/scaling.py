"""Feature scaling. Each function collects statistics in one pass and returns expressions with them as literals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, stddev_pop, struct, when


def z_scores(df: DataFrame, features: dict[str, Column]) -> dict[str, Column]:
    """Standardise each feature using its mean and population standard deviation. Constant features map to 0."""
    return {
        name: (
            (features[name] - stats.mean) / stats.deviation
            if stats.low != stats.high
            else F.abs(features[name]) * 0.0
        )
        for name, stats in _collect_feature_stats(df, features).items()
    }


def min_max_scale(
    df: DataFrame, features: dict[str, Column], constant: float = 0.0
) -> dict[str, Column]:
    """Scale each feature to [0, 1], or to `constant` if its minimum equals its maximum. Nulls are preserved."""
    return {
        name: (
            (features[name] - stats.low) / (stats.high - stats.low)
            if stats.low != stats.high
            else when(features[name].isNotNull(), constant)
        )
        for name, stats in _collect_feature_stats(df, features).items()
    }


def _collect_feature_stats(df: DataFrame, features: dict[str, Column]) -> dict:
    agg_funcs = {"mean": avg, "deviation": stddev_pop, "low": F.min, "high": F.max}
    summaries = [
        struct(
            *[
                agg_func(feature).alias(stat_name)
                for stat_name, agg_func in agg_funcs.items()
            ]
        ).alias(name)
        for name, feature in features.items()
    ]
    return df.agg(*summaries).first().asDict()
