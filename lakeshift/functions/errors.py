"""Classification of copy error messages into a recovery class and action.

Rules are case-sensitive substring tests applied in order; the first match wins.
A recognised class leads to one more copy attempt after the action; anything else
fails the table.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Error text fragments recognised by the copy job, tested in this order, with the
# class and recovery action each leads to.
ERROR_RULES = (
    ("Tried to clone a version of the table where files have been deleted manually or by VACUUM",
     "deleted_source_files", "repair_source"),
    ("Changing column mapping mode from", "column_mapping_change", "reset_target"),
    ("java.util.concurrent.ExecutionException: java.io.FileNotFoundException",
     "target_file_missing", "reset_target"),
    ("A concurrent transaction has written new data since the current transaction read the table ",
     "concurrent_write", "reset_target"),
)

# Spark's own wording when a planned data file is gone at read time or when the read
# is set up. They are the Parquet counterparts of deleted source files.
SPARK_MISSING_FILE = ("FAILED_READ_FILE.FILE_NOT_EXIST", "deleted_source_files", "repair_source")
SPARK_MISSING_PATH = ("[PATH_NOT_FOUND]", "deleted_source_files", "repair_source")

UNRECOGNISED = ("other", "fail")


def _chain(message: Column, index: int, rules) -> Column:
    expr = None
    for fragment, *result in rules:
        cond = message.contains(fragment)
        value = F.lit(result[index])
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(F.lit(UNRECOGNISED[index]))


def error_class(message: Column, rules=ERROR_RULES) -> Column:
    return _chain(message, 0, rules)


def error_action(message: Column, rules=ERROR_RULES) -> Column:
    return _chain(message, 1, rules)


def classify_message(message: str, rules=ERROR_RULES + (SPARK_MISSING_FILE, SPARK_MISSING_PATH)) -> tuple[str, str]:
    """Driver-side classification of one exception text raised by a copy."""
    for fragment, cls, action in rules:
        if fragment in message:
            return cls, action
    return UNRECOGNISED
