"""Helpers for selecting document columns and filtering documents by an operator's verdicts.

An operator reads only the columns it is given by name and returns a separate DataFrame, so other
column names cannot conflict. Results are keyed by `doc_id` and `text_hash`; the hash distinguishes
rows with duplicate or null IDs.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.columns import column
from feedwarden.operators.joins import lookup_join
from feedwarden.workspace import materialize


def select_doc_columns(
    docs: DataFrame, id_col: str, text_col: str, *extra_cols: Column
) -> DataFrame:
    """Select `doc_id`, `text_hash`, `text` (with nulls as empty strings) and any extra columns."""
    return docs.select(
        *_doc_key_columns(id_col, text_col),
        _text_or_empty(text_col).alias("text"),
        *extra_cols,
    )


def filter_by_verdict(
    docs: DataFrame,
    verdicts: DataFrame,
    id_col: str,
    text_col: str,
    *,
    once: bool = False,
) -> DataFrame:
    """Return the rows of `docs` marked as `kept`, unchanged. If `once` is set, deduplicate them.

    Only the keys to drop or deduplicate are joined. If they are few enough to broadcast, the joins
    shuffle no text.
    """
    keyed = docs.select(
        F.struct(*_doc_key_columns(id_col, text_col)).alias("identity"),
        F.struct("*").alias("row"),
    )
    flagged_keys = materialize(
        verdicts.groupBy("doc_id", "text_hash")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("repeats"))
        .filter(~F.col("kept") | (F.lit(once) & (F.col("repeats") > 1)))
        .select(F.struct("doc_id", "text_hash").alias("identity"), "kept")
    )
    unflagged = lookup_join(keyed, flagged_keys, ["identity"], "left_anti")
    if (duplicate_keys := flagged_keys.filter("kept")).isEmpty():
        return unflagged.select("row.*")
    deduplicated = lookup_join(
        keyed, duplicate_keys, ["identity"], "left_semi"
    ).dropDuplicates(["identity"])
    return unflagged.union(deduplicated).select("row.*")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def assign_fold(doc_id: Column, n_folds: int) -> Column:
    """Assign a deterministic fold: the CRC-32 of the ID as a string, modulo `n_folds`."""
    return (
        F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % n_folds
    )


def _text_or_empty(text_col: str) -> Column:
    return F.coalesce(column(text_col).cast("string"), F.lit(""))


def _doc_key_columns(id_col: str, text_col: str) -> tuple[Column, Column]:
    doc_id = column(id_col).cast("long")
    return doc_id.alias("doc_id"), F.xxhash64(_text_or_empty(text_col)).alias(
        "text_hash"
    )
