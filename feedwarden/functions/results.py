"""Expressions that summarize the metric and validation arrays in verifications and ledger rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def size_metric(metrics_col: str = "metrics") -> Column:
    """Return the Size metric from the metrics array."""
    return F.expr(f"get(filter({metrics_col}, m -> m.name = 'Size'), 0)")


def row_count(metrics_col: str = "metrics") -> Column:
    """Return the value of the Size metric as a bigint."""
    return size_metric(metrics_col)["value"].cast("bigint")


def profiled_columns(metrics_col: str = "metrics") -> Column:
    """Return the columns that have a Completeness metric, whether or not it was computed."""
    return F.expr(f"filter({metrics_col}, m -> m.name = 'Completeness').instance")


def incomplete_columns(metrics_col: str = "metrics") -> Column:
    """Return the columns that contain nulls, or all columns if the input was empty."""
    return F.expr(
        f"filter({metrics_col}, m -> m.name = 'Completeness' AND m.value < 1).instance"
    )


def count_failed_constraints(
    validation_col: str = "validation", level: str | None = None
) -> Column:
    """Count failed constraints, optionally only in checks of the given severity level."""
    if level is None:
        return F.expr(f"size(array_remove({validation_col}.constraint_success, true))")
    return F.size(
        F.filter(
            validation_col,
            lambda v: ~v["constraint_success"] & (v["check_level"] == str(level)),
        )
    )


def failed_checks(validation_col: str = "validation") -> Column:
    """Return the sorted, distinct names of the failed checks."""
    # Reference only the two leaf fields so that the scan can prune the other nested columns.
    leaf_fields = f"{validation_col}.check_name, {validation_col}.check_success"
    failed_names = (
        f"zip_with({leaf_fields}, (name, success) -> if(success, NULL, name))"
    )
    return F.expr(f"sort_array(array_distinct(array_compact({failed_names})))")


def check_failed(check_name: str, validation_col: str = "validation") -> Column:
    """Return whether the named check ran and failed."""
    return F.array_contains(failed_checks(validation_col), check_name)


def overall_status(validation_col: str = "validation") -> Column:
    """Return the highest severity level among failed checks, or ``Success`` if none failed."""
    return F.expr(f"""CASE
            WHEN exists({validation_col}, v -> NOT v.check_success AND v.check_level = 'Error')
                THEN 'Error'
            WHEN exists({validation_col}, v -> NOT v.check_success) THEN 'Warning'
            ELSE 'Success'
        END""")
