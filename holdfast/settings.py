"""Constants and defaults shared across jobs."""

from datetime import datetime

# Results never depend on the wall clock. Jobs take the run time as an argument, with this default.
DEFAULT_RUN_TIME = datetime(2026, 1, 1)

SEED = 42

# Stage names of the daily job, as they appear in the log.
INGESTION = "data_ingestion"
VALIDATION = "data_validation"
TRAINING = "data_preparation_training"
INFERENCE = "inference"
REPORTING = "report_generation"
MONITORING = "monitoring_summary"
VERSIONING = "data_versioning_summary"

# Stage statuses.
SUCCESS = "success"
FAILED = "failed"
SKIPPED = "skipped"

_RUN_ID_FORMAT = "%Y%m%d_%H%M%S"


def run_id(run_time: datetime) -> str:
    """Return the ID of a run and its snapshots. IDs sort chronologically."""
    return run_time.strftime(_RUN_ID_FORMAT)


def parse_run_id(identifier: str) -> datetime:
    """Parse a run ID into its run time."""
    return datetime.strptime(identifier, _RUN_ID_FORMAT)


def version_id(run_time: datetime) -> str:
    """Return the ID of the data version recorded by a run."""
    return f"v{run_id(run_time)}"
