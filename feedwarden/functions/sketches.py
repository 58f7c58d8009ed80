"""SQL for HyperLogLog distinct-count sketches: at most 16 KB each, with 0.8% standard error."""

_LG_REGISTERS = 14


def sketch_sql(expr: str) -> str:
    """Return a SQL aggregate that builds an HLL sketch of an expression's non-null values.

    Hashing first supports all data types, as well as empty strings, which the sketch would skip.
    """
    return (
        f"hll_sketch_agg(if({expr} IS NULL, NULL, xxhash64({expr})), {_LG_REGISTERS})"
    )


def estimate_sql(sketch: str) -> str:
    """Return SQL that estimates the distinct count from a sketch.

    A sketch's default estimate depends on insertion order. After a union it depends only on the
    registers, which makes the result deterministic for the same rows.
    """
    return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"
