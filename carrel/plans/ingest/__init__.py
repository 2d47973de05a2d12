"""Ingest, clean and validate raw data."""

from carrel.plans.ingest.catalogue import load_catalogue
from carrel.plans.ingest.ledger import loan_ledger_upsert
from carrel.plans.ingest.logs import entry_log_ingest, seat_log_ingest
from carrel.plans.ingest.quality import record_quality_report
from carrel.plans.ingest.server_log import homepage_visit_extraction

__all__ = [
    "entry_log_ingest",
    "homepage_visit_extraction",
    "load_catalogue",
    "loan_ledger_upsert",
    "record_quality_report",
    "seat_log_ingest",
]
