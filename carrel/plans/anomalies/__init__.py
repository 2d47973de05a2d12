"""Anomaly detection jobs: long absences, abnormal gate passages, outlier patrons and days, and the resulting alerts."""

from carrel.plans.anomalies.gates import (
    abnormal_passages,
    campus_safety_alerts,
    long_absence,
)
from carrel.plans.anomalies.outliers import (
    forecast_residual_anomalies,
    isolation_forest_outliers,
    kmeans_outliers,
)
from carrel.plans.anomalies.weeks import model_anomaly_alerts

__all__ = [
    "abnormal_passages",
    "campus_safety_alerts",
    "forecast_residual_anomalies",
    "isolation_forest_outliers",
    "kmeans_outliers",
    "long_absence",
    "model_anomaly_alerts",
]
