"""Checks: named groups of constraints on a table's metrics."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from enum import StrEnum
from typing import Self

from pyspark.sql import Column

from feedwarden.operators.analyzers import (
    Analyzer,
    Completeness,
    Compliance,
    NonNegative,
    Size,
    Uniqueness,
)

Assertion = Callable[[Column], Column]

# Existing ledgers store the default suite's checks under these names.
SIZE_CHECK = "Size nonzero"
AMOUNT_CHECK = "Salary positive"
COMPLETENESS_CHECK = "Fields complete"


class Level(StrEnum):
    """The severity of a failed check."""

    WARNING = "Warning"
    ERROR = "Error"


def is_one(share: Column) -> Column:
    """Return whether the ratio equals 1, meaning that every row complies."""
    return share == 1


def constraint_name(metric: str, arguments: Iterable[str]) -> str:
    """The name under which ledgers record a constraint, such as ``SizeConstraint(Size(None))``."""
    return f"{metric}Constraint({metric}({','.join((*arguments, 'None'))}))"


@dataclass(frozen=True)
class Constraint:
    """An assertion on the value of one metric. If set, `label` overrides the metric's instance."""

    analyzer: Analyzer
    assertion: Assertion = is_one
    label: str | None = None

    @property
    def name(self) -> str:
        """The constraint's name in results."""
        return constraint_name(self.analyzer.name, self.analyzer.arguments)


@dataclass(frozen=True)
class EveryColumnComplete:
    """A placeholder that expands to one completeness constraint per input column."""


@dataclass(frozen=True)
class Check:
    """A named group of constraints. Each builder method returns a copy with constraints appended.

    The check fails if any constraint fails; the remaining constraints are still evaluated.
    """

    name: str
    level: Level = Level.ERROR
    constraints: tuple[Constraint | EveryColumnComplete, ...] = ()

    def has(self, analyzer: Analyzer, assertion: Assertion = is_one) -> Self:
        """Require the analyzer's metric to satisfy `assertion`."""
        return replace(
            self, constraints=(*self.constraints, Constraint(analyzer, assertion))
        )

    def has_size(self, assertion: Assertion) -> Self:
        """Require the row count to satisfy `assertion`, e.g. ``has_size(lambda n: n > 0)``."""
        return self.has(Size(), assertion)

    def has_rows(self) -> Self:
        """Require at least one row."""
        return self.has_size(lambda row_count: row_count > 0)

    def is_complete(self, *columns: str) -> Self:
        """Require that the given columns contain no nulls."""
        new_constraints = (Constraint(Completeness(column)) for column in columns)
        return replace(self, constraints=(*self.constraints, *new_constraints))

    def is_complete_everywhere(self) -> Self:
        """Require that no input column contains nulls."""
        return replace(self, constraints=(*self.constraints, EveryColumnComplete()))

    def is_non_negative(self, column: str) -> Self:
        """Require that no value is negative. Null, zero and NaN pass."""
        return self.has(NonNegative(column))

    def is_unique(self, *columns: str) -> Self:
        """Require that the key has no duplicates. Rows with an all-null key are ignored."""
        return self.has(Uniqueness(*columns))

    def satisfies(
        self, label: str, predicate: str, required_columns: Sequence[str] = ()
    ) -> Self:
        """Require every row to satisfy a SQL predicate; see `Compliance`."""
        return self.has(Compliance(label, predicate, tuple(required_columns)))


Suite = Sequence[Check]


def get_required_analyzers(checks: Suite) -> list[Analyzer]:
    """Return the distinct analyzers referenced by the checks, in order of first use."""
    constraints = (constraint for check in checks for constraint in check.constraints)
    return list(
        dict.fromkeys(c.analyzer for c in constraints if isinstance(c, Constraint))
    )


def default_suite(amount_col: str = "salary") -> list[Check]:
    """Return the default checks: at least one row, no negative `amount_col` and no nulls."""
    return [
        Check(SIZE_CHECK).has_rows(),
        Check(AMOUNT_CHECK).is_non_negative(amount_col),
        Check(COMPLETENESS_CHECK).is_complete_everywhere(),
    ]
