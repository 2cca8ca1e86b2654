"""Persistence of fitted models as commit log records."""

from pyspark.sql import SparkSession

from ringrank.sources.outputs import CommitLog


def save_record(spark: SparkSession, path: str, record: dict) -> None:
    """Commit a model record. An empty record (nothing to fit) never replaces an existing one."""
    log = CommitLog(spark, path)
    if record or not log.number:
        log.commit(record)


def load_record(spark: SparkSession, path: str) -> dict:
    """Load the active record. Raise FileNotFoundError if no training has completed at `path`."""
    log = CommitLog(spark, path)
    if not log.number:
        raise FileNotFoundError(f"no model has been saved at {path}")
    return log.record


def is_saved(spark: SparkSession, path: str) -> bool:
    """Return whether an active model exists at `path`."""
    return bool(CommitLog(spark, path).record)
