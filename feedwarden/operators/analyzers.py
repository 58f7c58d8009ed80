"""Analyzers: declarative definitions of individual metrics.

An analyzer doesn't read data. It defines its metric as SQL aggregate expressions, and
`metrics.measure` combines the expressions of all analyzers into a shared scan.
"""

import re
from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, NumericType, StringType

from feedwarden.functions.columns import quoted, get_column_type
from feedwarden.functions.parsing import DECIMAL_PATTERN
from feedwarden.functions.sketches import estimate_sql, sketch_sql


def missing_column_cause(name: str) -> str:
    """Return the failure message for a metric whose column is missing."""
    return f"The input has no column {name}."


def _numeric_sql(column: str, finite_only: bool) -> str:
    value = quoted(column)
    return (
        f"if(abs(double({value})) < double('inf'), {value}, NULL)"
        if finite_only
        else value
    )


class MetricAggregates(NamedTuple):
    """The SQL aggregate expressions for one metric. A null `value` means it is undefined."""

    value: str
    measured_rows: str
    matching_rows: str = "NULL"


class Analyzer(ABC):
    """Base class for a metric, identified in results by its entity, name and instance."""

    name: ClassVar[str]
    accepted_types: ClassVar[tuple[type[DataType], ...]] = (DataType,)
    value_without_rows: ClassVar[float | None] = None
    undefined_cause: ClassVar[str] = "No rows to measure."
    # Whether numeric strings must be parsed before the metric is computed.
    needs_types: ClassVar[bool] = False

    @property
    @abstractmethod
    def columns(self) -> tuple[str, ...]:
        """The names of the top-level columns that the metric requires."""

    @property
    def entity(self) -> str:
        """The scope of the metric: the dataset, a single column or multiple columns."""
        return ("Dataset", "Column", "Multicolumn")[min(len(self.columns), 2)]

    @property
    def instance(self) -> str:
        """The identifier that distinguishes this metric from others with the same name."""
        return ",".join(self.columns) or "*"

    @property
    def arguments(self) -> tuple[str, ...]:
        """The analyzer's parameters as they appear in constraint names."""
        return self.columns

    def may_read(self, column: str) -> bool:
        """Return whether the metric may depend on `column`, matched by exact name."""
        return column in self.columns

    def obstacle(self, df: DataFrame) -> str | None:
        """Validate the schema of `df` for this metric; return an error message or None."""
        for name in self.columns:
            data_type = get_column_type(df, name)
            if data_type is None:
                return missing_column_cause(name)
            if not isinstance(data_type, self.accepted_types):
                return f"{self.name} can't be taken from {name}, a {data_type.typeName()} column."
        return None


class RowAnalyzer(Analyzer):
    """A metric computed by aggregating rows directly."""

    @abstractmethod
    def figures(self, df: DataFrame) -> MetricAggregates:
        """Return the aggregate expressions to evaluate over the rows of `df`."""


class RatioAnalyzer(RowAnalyzer):
    """The fraction of all rows that match a predicate. A null result counts as no match."""

    @abstractmethod
    def condition(self, df: DataFrame) -> str:
        """Return the row-level SQL predicate."""

    def figures(self, df: DataFrame) -> MetricAggregates:
        match_count = f"count(CASE WHEN {self.condition(df)} THEN 1 END)"
        return MetricAggregates(
            f"try_divide({match_count}, count(*))", "count(*)", match_count
        )


@dataclass(frozen=True)
class _SingleColumnMixin:
    column: str

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,)


@dataclass(frozen=True)
class Size(RowAnalyzer):
    """The number of rows."""

    name = "Size"
    columns = ()
    value_without_rows = 0.0

    def figures(self, df: DataFrame) -> MetricAggregates:
        return MetricAggregates("count(*)", "count(*)")


@dataclass(frozen=True)
class Completeness(_SingleColumnMixin, RatioAnalyzer):
    """The fraction of non-null values in the column. Empty strings and NaN count as non-null."""

    name = "Completeness"

    def condition(self, df: DataFrame) -> str:
        return f"{quoted(self.column)} IS NOT NULL"


@dataclass(frozen=True)
class Compliance(RatioAnalyzer):
    """The fraction of rows that satisfy a SQL `predicate`, reported under `label`.

    A predicate that raises on any row aborts the shared scan, so prefer Spark's ``try_``
    functions. If a column in `reads` is missing, the metric fails with that as its cause.
    """

    label: str
    predicate: str
    reads: tuple[str, ...] = ()

    name = "Compliance"
    entity = "Column"
    needs_types = True

    @property
    def columns(self) -> tuple[str, ...]:
        return self.reads

    @property
    def instance(self) -> str:
        return self.label

    @property
    def arguments(self) -> tuple[str, ...]:
        return (self.label, self.predicate)

    def may_read(self, column: str) -> bool:
        pattern = rf"(?<!\w){re.escape(column)}(?!\w)"
        return column in self.reads or bool(
            column and re.search(pattern, self.predicate)
        )

    def condition(self, df: DataFrame) -> str:
        # The newline terminates any trailing SQL comment in the predicate.
        return f"({self.predicate}\n)"

    def obstacle(self, df: DataFrame) -> str | None:
        if cause := super().obstacle(df):
            return cause
        try:
            df.filter(self.predicate)
        except AnalysisException as error:
            return f"The condition can't be evaluated: {str(error).strip().splitlines()[0]}"
        return None


class NumericCompliance(Compliance):
    """`Compliance` that fails instead of risking an exception on non-numeric `reads` columns."""

    accepted_types = (NumericType,)


@dataclass(frozen=True)
class NonNegative(_SingleColumnMixin, RatioAnalyzer):
    """The fraction of rows where the column is null, NaN or non-negative.

    A string complies if it is a plain non-negative decimal, so a non-numeric value in a CSV
    column lowers the ratio instead of failing the metric.
    """

    name = "Compliance"
    accepted_types = (NumericType, StringType)

    @property
    def instance(self) -> str:
        return f"{self.column} is non-negative"

    @property
    def arguments(self) -> tuple[str, ...]:
        return (self.instance, f"COALESCE({self.column}, 0.0) >= 0")

    def condition(self, df: DataFrame) -> str:
        number = value = quoted(self.column)
        if isinstance(get_column_type(df, self.column), StringType):
            number = f"if({value} RLIKE '{DECIMAL_PATTERN}', try_cast({value} AS DOUBLE), NULL)"
        return f"({value} IS NULL OR {number} >= 0)"


@dataclass(frozen=True)
class Mean(_SingleColumnMixin, RowAnalyzer):
    """The mean of the non-null values. `finite_only` also excludes NaN and infinities."""

    finite_only: bool = False

    name = "Mean"
    needs_types = True
    accepted_types = (NumericType,)
    undefined_cause = "There are no values, or some aren't finite."

    def figures(self, df: DataFrame) -> MetricAggregates:
        value = _numeric_sql(self.column, self.finite_only)
        return MetricAggregates(f"avg(double({value}))", f"count({value})")


@dataclass(frozen=True)
class Correlation(RowAnalyzer):
    """Pearson correlation over rows where both columns are non-null (finite, if `finite_only`)."""

    first: str
    second: str
    finite_only: bool = False

    name = "Correlation"
    needs_types = True
    accepted_types = (NumericType,)
    undefined_cause = (
        "There are under two pairs, or a column is constant or not finite."
    )

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.first, self.second)

    def figures(self, df: DataFrame) -> MetricAggregates:
        x, y = (_numeric_sql(name, self.finite_only) for name in self.columns)
        # corr() raises on a constant column, and rounding errors can make its merged variance
        # nonzero. Comparing min and max detects constant columns reliably.
        paired = (f"if({y} IS NULL, NULL, {x})", f"if({x} IS NULL, NULL, {y})")
        both_vary = " AND ".join(f"min({value}) < max({value})" for value in paired)
        denominator = f"sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x}))"
        value = f"if({both_vary}, try_divide(regr_sxy({y}, {x}), {denominator}), NULL)"
        return MetricAggregates(value, f"count({x}, {y})")


@dataclass(frozen=True)
class ApproxCountDistinct(_SingleColumnMixin, RowAnalyzer):
    """A deterministic approximate count of distinct non-null values that avoids shuffling them."""

    name = "ApproxCountDistinct"
    value_without_rows = 0.0

    def figures(self, df: DataFrame) -> MetricAggregates:
        value = quoted(self.column)
        return MetricAggregates(estimate_sql(sketch_sql(value)), f"count({value})")


@dataclass(frozen=True, init=False)
class KeyAnalyzer(Analyzer):
    """A metric computed from the frequency of each key value.

    A row is excluded only if all key columns are null; otherwise comparison is null-safe.
    """

    key: tuple[str, ...]

    def __init__(self, column: str, *more_columns: str) -> None:
        object.__setattr__(self, "key", (column, *more_columns))

    @property
    def columns(self) -> tuple[str, ...]:
        return self.key

    @property
    def arguments(self) -> tuple[str, ...]:
        return (f"List({', '.join(self.key)})",)

    @abstractmethod
    def figures(self, count_sql: str) -> MetricAggregates:
        """Return the aggregates over one row per key value, whose frequency is `count_sql`."""


class Uniqueness(KeyAnalyzer):
    """The fraction of non-null-key rows whose key occurs once: ``[a, a, b, null]`` gives 1/3."""

    name = "Uniqueness"
    undefined_cause = "No row has a value for the key."

    def figures(self, count_sql: str) -> MetricAggregates:
        unique_rows = f"count_if({count_sql} = 1)"
        keyed_rows = f"sum({count_sql})"
        return MetricAggregates(
            f"try_divide({unique_rows}, {keyed_rows})", keyed_rows, unique_rows
        )


class CountDistinct(KeyAnalyzer):
    """The exact number of distinct key values."""

    name = "CountDistinct"
    value_without_rows = 0.0

    def figures(self, count_sql: str) -> MetricAggregates:
        return MetricAggregates(f"count({count_sql})", f"sum({count_sql})")
