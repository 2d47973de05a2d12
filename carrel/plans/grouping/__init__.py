"""User segmentation by resource usage and study time patterns."""

from carrel.plans.grouping.clusters import (
    cluster_count_selection,
    user_groups_dbscan,
    user_groups_kmeans,
)
from carrel.plans.grouping.comparison import (
    group_behaviour_comparison,
    group_resource_demand,
)
from carrel.plans.grouping.study_rhythm import (
    study_cycle_detection,
    study_time_distribution,
)
from carrel.plans.grouping.study_types import study_type_clusters, study_type_rules

__all__ = [
    "cluster_count_selection",
    "group_behaviour_comparison",
    "group_resource_demand",
    "study_cycle_detection",
    "study_time_distribution",
    "study_type_clusters",
    "study_type_rules",
    "user_groups_dbscan",
    "user_groups_kmeans",
]
