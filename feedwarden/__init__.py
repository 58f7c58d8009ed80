"""Data quality checks for tables and delivered files, built on Spark."""

from feedwarden.operators.analyzers import (
    ApproxCountDistinct,
    Completeness,
    Compliance,
    Correlation,
    CountDistinct,
    Mean,
    NonNegative,
    Size,
    Uniqueness,
)
from feedwarden.operators.checks import Check, Level, default_suite
from feedwarden.operators.metrics import analyze, profile, successful
from feedwarden.operators.nested import describe_schema, flatten, widen_map
from feedwarden.operators.verification import Verification, verify
from feedwarden.sources.formats import read_files, write_files

__all__ = [
    "ApproxCountDistinct",
    "Check",
    "Completeness",
    "Compliance",
    "Correlation",
    "CountDistinct",
    "Level",
    "Mean",
    "NonNegative",
    "Size",
    "Uniqueness",
    "Verification",
    "analyze",
    "default_suite",
    "describe_schema",
    "flatten",
    "profile",
    "read_files",
    "successful",
    "verify",
    "widen_map",
    "write_files",
]
