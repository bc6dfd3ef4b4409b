"""Status of a recorded copy attempt.

* ``skipped`` - no error and no source location: the table was not copyable.
* ``copied``  - no error, a source location, and equal non-NULL row counts.
* ``failed``  - anything else, including a copy whose counts differ.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_skipped(error_reason: str = "error_reason", source_location: str = "source_location") -> Column:
    return F.col(error_reason).isNull() & (F.col(source_location) == "")


def is_copied(
    error_reason: str = "error_reason",
    source_location: str = "source_location",
    source_count: str = "source_count",
    target_count: str = "target_count",
) -> Column:
    return (
        F.col(error_reason).isNull()
        & (F.col(source_location) != "")
        & F.col(source_count).isNotNull()
        & F.col(target_count).isNotNull()
        & (F.col(source_count) == F.col(target_count))
    )


def outcome_status() -> Column:
    """'skipped', 'copied' or 'failed' for a row shaped like the outcome log."""
    return (
        F.when(is_skipped(), F.lit("skipped"))
        .when(is_copied(), F.lit("copied"))
        .otherwise(F.lit("failed"))
    )


def counts_differ() -> Column:
    """Both counts present and different."""
    return (
        F.col("source_count").isNotNull()
        & F.col("target_count").isNotNull()
        & (F.col("source_count") != F.col("target_count"))
    )
