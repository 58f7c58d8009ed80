"""Run data quality checks on a table or on each group. Failures are reported, not raised."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.columns import quoted
from feedwarden.functions.results import overall_status
from feedwarden.operators.analyzers import Analyzer, Completeness
from feedwarden.operators.checks import (
    Check,
    Constraint,
    EveryColumnComplete,
    Level,
    Suite,
    get_required_analyzers,
    constraint_name,
)
from feedwarden.operators.metrics import measure, profile_analyzers, successful
from feedwarden.schemas import METRIC_SCHEMA, VALIDATION_SCHEMA
from feedwarden.workspace import materialize


def _select_fields_sql(struct: str, names: Sequence[str]) -> str:
    """Build a SQL expression that projects a struct to the given fields."""
    return "struct(" + ", ".join(f"{struct}.{name} AS {name}" for name in names) + ")"


# Each result holds the constraint name, whether it passed, and the metric it was evaluated on.
_COLUMN_RESULTS_SQL = f"""
    transform(filter(profile, r -> r.name = '{Completeness.name}'), r -> named_struct(
        'name', format_string('{constraint_name(Completeness.name, ["%s"])}', r.instance),
        'held', r.success AND r.value = 1,
        'reading', r))"""

_VALIDATION_RESULTS_SQL = f"""
    flatten(transform(
        transform(_judged, c -> struct(c AS of, array_min(c.outcomes.held) AS success)),
        c -> transform(c.of.outcomes, o -> named_struct(
            'check_name', c.of.name,
            'check_level', c.of.level,
            'check_success', c.success,
            'constraint_name', o.name,
            'constraint_success', o.held,
            'constraint_message', if(o.held, NULL, coalesce(
                o.reading.cause,
                'Value: ' || o.reading.value || ' does not meet the constraint requirement!')),
            'constraint_metric', {_select_fields_sql("o.reading", METRIC_SCHEMA.names)},
            'measured_rows', o.reading.measured_rows,
            'matching_rows', o.reading.matching_rows))))"""


@dataclass(frozen=True)
class Verification:
    """The lazy result of `verify`, with a method for each view of it.

    `summary` has one row per group: the `by` columns, the metrics required by the checks
    (``readings``), the ``profile`` metrics, and ``validation``, with one entry per constraint in
    declaration order.
    """

    summary: DataFrame
    by: tuple[str, ...]

    def _select(self, *expressions: str) -> DataFrame:
        return self.summary.selectExpr(*map(quoted, self.by), *expressions)

    def computed(self) -> Self:
        """Return a materialized copy, so that multiple views don't each rescan the data."""
        return replace(self, summary=materialize(self.summary))

    def validations(self) -> DataFrame:
        """Return one row per constraint, with three distinct success flags.

        ``constraint_metric.success`` means that the metric was computed, ``constraint_success``
        that the assertion passed, and ``check_success`` that all of the check's assertions passed.
        """
        return self._select("inline(validation)")

    def brief(self, **group_exprs: Column) -> DataFrame:
        """Return a condensed form of `validations`; see `explode_validation_summary`."""
        return explode_validation_summary(self.summary, self.by, **group_exprs)

    def report(self) -> DataFrame:
        """Return `validations` as a flat report with human-readable statuses."""
        return self.validations().selectExpr(
            *map(quoted, self.by),
            "check_name",
            "check_level",
            "if(check_success, 'Success', check_level) AS check_status",
            "constraint_name",
            "if(constraint_success, 'Success', 'Failure') AS constraint_status",
            "constraint_message",
            "constraint_metric.name",
            "constraint_metric.instance",
            "constraint_metric.value",
        )

    def metrics(self) -> DataFrame:
        """Return the distinct computed metrics, whether or not their constraints passed."""
        return successful(
            self._select("inline(array_distinct(validation.constraint_metric))"),
            self.by,
        )

    def profile(self) -> DataFrame:
        """Return the profile metrics computed in the same pass."""
        return self._select("inline(profile)")

    def status(self) -> DataFrame:
        """Return each group's ``status``: ``Success``, or its most severe failed check's level."""
        return self.summary.select(
            *map(quoted, self.by), overall_status().alias("status")
        )

    def packed(self) -> DataFrame:
        """Return one row per group with ``metrics`` and ``validation`` arrays in ledger format."""
        return self._select(
            f"transform(profile, r -> {_select_fields_sql('r', METRIC_SCHEMA.names)}) AS metrics",
            f"transform(validation, v -> {_select_fields_sql('v', VALIDATION_SCHEMA.names)}) AS validation",
        )


def explode_validation_summary(
    df: DataFrame, keep: Sequence[str], **group_exprs: Column
) -> DataFrame:
    """Explode ``validation`` into rows of check name, instance, value and two success flags.

    The `keep` columns come first and the `group_exprs` columns last.
    """
    id_columns = [quoted(name) for name in keep]
    entries = df.withColumns(group_exprs).selectExpr(
        *id_columns, *group_exprs, "inline(validation)"
    )
    return entries.selectExpr(
        *id_columns,
        "check_name",
        "constraint_metric.instance",
        "constraint_metric.value",
        "constraint_success",
        "check_success",
        *group_exprs,
    )


def verify(
    df: DataFrame,
    checks: Suite,
    by: Sequence[str] = (),
    *,
    groups: DataFrame | None = None,
    with_profile: bool = False,
) -> Verification:
    """Evaluate all checks together, on the whole table or on each group of `by`.

    `with_profile` also computes the completeness of every column other than `by`, in the same
    pass; otherwise only the columns that the checks need are read. For `groups` see
    `metrics.measure`.
    """
    with_profile |= any(EveryColumnComplete() in check.constraints for check in checks)
    profiling_analyzers = profile_analyzers(
        name for name in df.columns if name not in by
    )
    return evaluate_checks(
        compute_check_metrics(
            df, checks, profiling_analyzers if with_profile else [], by, groups
        ),
        checks,
    )


def compute_check_metrics(
    df: DataFrame,
    checks: Suite,
    profiling_analyzers: Sequence[Analyzer],
    by: Sequence[str] = (),
    groups: DataFrame | None = None,
) -> DataFrame:
    """Compute each group's check metrics (``readings``) and ``profile``; step one of `verify`."""
    check_analyzers = get_required_analyzers(checks)
    return measure(df, [*check_analyzers, *profiling_analyzers], by, groups).selectExpr(
        "* EXCEPT (readings)",
        f"slice(readings, 1, {len(check_analyzers)}) AS readings",
        f"slice(readings, {len(check_analyzers) + 1}, {len(profiling_analyzers)}) AS profile",
    )


def evaluate_checks(metrics_df: DataFrame, checks: Suite) -> Verification:
    """Apply the assertions to the result of `compute_check_metrics`; step two of `verify`."""
    if not checks or not all(check.constraints for check in checks):
        raise ValueError(
            "A verification needs checks, and every check needs a constraint"
        )
    analyzers = get_required_analyzers(checks)
    check_results = F.array(*(_evaluate_check(check, analyzers) for check in checks))
    summary = metrics_df.withColumn("_judged", check_results).selectExpr(
        "* EXCEPT (_judged)", f"{_VALIDATION_RESULTS_SQL} AS validation"
    )
    by = tuple(
        name for name in metrics_df.columns if name not in ("readings", "profile")
    )
    return Verification(summary, by)


def _evaluate_check(check: Check, analyzers: list[Analyzer]) -> Column:
    constraint_results = (
        (
            F.array(
                _evaluate_constraint(constraint, analyzers.index(constraint.analyzer))
            )
            if isinstance(constraint, Constraint)
            else F.expr(_COLUMN_RESULTS_SQL)
        )
        for constraint in check.constraints
    )
    return F.struct(
        F.lit(check.name).alias("name"),
        F.lit(Level(check.level).value).alias("level"),
        F.concat(*constraint_results).alias("outcomes"),
    )


def _evaluate_constraint(constraint: Constraint, metric_index: int) -> Column:
    """Evaluate a constraint without applying its assertion to a failed metric's placeholder 0."""
    metric_sql = f"readings[{metric_index}]"
    passed = F.when(
        F.expr(f"{metric_sql}.success"),
        constraint.assertion(F.expr(f"{metric_sql}.value")),
    )
    metric = F.expr(metric_sql)
    if constraint.label is not None:
        metric = metric.withField("instance", F.lit(constraint.label))
    return F.struct(
        F.lit(constraint.name).alias("name"),
        passed.eqNullSafe(True).alias("held"),
        metric.alias("reading"),
    )
