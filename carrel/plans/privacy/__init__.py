"""Patron privacy: pseudonymisation, k-anonymity, l-diversity and t-closeness audits, and anonymised releases."""

from carrel.plans.privacy.audits import k_anonymity_l_diversity_audit, t_closeness_audit
from carrel.plans.privacy.boxes import multidimensional_anonymisation
from carrel.plans.privacy.generalisation import (
    anonymisation_loss_report,
    anonymised_release,
)
from carrel.plans.privacy.pseudonymisation import pseudonymised_records
from carrel.plans.privacy.trails import trail_reidentification_audit

__all__ = [
    "anonymisation_loss_report",
    "anonymised_release",
    "k_anonymity_l_diversity_audit",
    "multidimensional_anonymisation",
    "pseudonymised_records",
    "t_closeness_audit",
    "trail_reidentification_audit",
]
