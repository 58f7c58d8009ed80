"""Run analyzers in shared scans, over a whole DataFrame or per group.

Regardless of the number of analyzers, the data is scanned at most twice: once for all row
aggregates and once for all key frequency metrics. Both scans use partial aggregation before the
shuffle, so hot groups and keys don't cause skew.

A *reading* is a metric result (entity, name, instance, success, value) with its failure
``cause``, its ``measured_rows`` count and, for ratios, its ``matching_rows`` count. A metric
that can't be computed has success false and value 0, and doesn't affect the other metrics.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedwarden.functions.columns import (
    column,
    collection_literal,
    quoted,
    get_column_type,
)
from feedwarden.operators.analyzers import (
    Analyzer,
    Completeness,
    Correlation,
    MetricAggregates,
    KeyAnalyzer,
    RowAnalyzer,
    Size,
)
from feedwarden.workspace import create_local_dataframe

_LABELS_TYPE = "array<struct<entity:string, name:string, instance:string, cause:string, fallback:double>>"
_PAIR_TYPE = "struct<pair_no:int, first:int, second:int, pair:string>"
_NULL_AGGREGATES_SQL = (
    "CAST(NULL AS struct<value:double, measured_rows:bigint, matching_rows:bigint>)"
)
_VALUE_SQL = "if(abs(figures.value) < double('inf'), figures.value, label.fallback)"
_METRIC_SQL = f"""named_struct(
    'entity', label.entity,
    'name', label.name,
    'instance', label.instance,
    'success', {_VALUE_SQL} IS NOT NULL,
    'value', coalesce({_VALUE_SQL}, 0D),
    'cause', if({_VALUE_SQL} IS NULL, label.cause, NULL),
    'measured_rows', coalesce(figures.measured_rows, 0L),
    'matching_rows', figures.matching_rows)"""


def analyze(
    df: DataFrame, analyzers: Iterable[Analyzer], by: Sequence[str] = ()
) -> DataFrame:
    """Return one reading per group and distinct analyzer. Null keys form their own group."""
    metrics_df = measure(df, list(dict.fromkeys(analyzers)), by)
    return metrics_df.selectExpr(*map(quoted, by), "inline(readings)")


def analyze_wide(
    df: DataFrame, analyzers: Mapping[str, Analyzer], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group, with each reading in a struct column named by its mapping key."""
    reading_exprs = (
        f"readings[{i}] AS {quoted(name)}" for i, name in enumerate(analyzers)
    )
    return measure(df, list(analyzers.values()), by).selectExpr(
        *map(quoted, by), *reading_exprs
    )


def value_or_null(reading_col: str) -> Column:
    """Return the value of a reading column, or null instead of 0 if the metric failed."""
    return F.expr(
        f"if({quoted(reading_col)}.success, {quoted(reading_col)}.value, NULL)"
    )


def profile_analyzers(columns: Iterable[str]) -> list[Analyzer]:
    """Return a `Size` analyzer followed by a `Completeness` analyzer for each column."""
    return [Size(), *map(Completeness, columns)]


def profile(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the row count and the completeness of every top-level column not in `by`."""
    return analyze(
        df, profile_analyzers(name for name in df.columns if name not in by), by
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, type, non-null count (``filled``) and completeness."""
    types = collection_literal(
        [data_type for _, data_type in df.dtypes], "array<string>"
    )
    return (
        measure(df, [Completeness(name) for name in df.columns])
        .selectExpr("posexplode(readings) AS (place, reading)")
        .select(
            F.expr("reading.instance AS column_name"),
            F.expr("place + 1 AS position"),
            types[F.col("place")].alias("data_type"),
            F.expr("reading.matching_rows AS filled"),
            F.expr("reading.value AS completeness"),
        )
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute a `Correlation` reading for each pair of numeric `columns` in a single scan.

    In wide format, the aggregate would have too many expressions for code generation.
    Unpivoting the pairs into rows allows a narrow aggregate grouped by pair.
    """
    pairs = [
        {
            "pair_no": pair_index,
            "first": i,
            "second": j,
            "pair": Correlation(x, y).instance,
        }
        for pair_index, ((i, x), (j, y)) in enumerate(
            combinations(enumerate(columns), 2)
        )
    ]
    exploded_pairs = F.inline(collection_literal(pairs, f"array<{_PAIR_TYPE}>"))
    values = F.array(*(column(name).cast("double") for name in columns))
    unpivoted = (
        df.select(values.alias("numbers"))
        .select("numbers", exploded_pairs)
        .selectExpr("pair_no", "numbers[first] AS x", "numbers[second] AS y")
        .filter("x IS NOT NULL AND y IS NOT NULL")
    )
    groups = create_local_dataframe(
        df.sparkSession, pairs, StructType.fromDDL(_PAIR_TYPE)
    )
    return (
        measure(unpivoted, [Correlation("x", "y")], ["pair_no"], groups)
        .selectExpr("pair", "inline(readings)")
        .withColumn("instance", F.col("pair"))
        .drop("pair")
    )


def successful(readings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the entity, instance, name and value of each successfully computed metric."""
    return readings.filter("success").select(
        *map(quoted, by), "entity", "instance", "name", "value"
    )


def measure(
    df: DataFrame,
    analyzers: Sequence[Analyzer],
    by: Sequence[str] = (),
    groups: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group, with a ``readings`` array in the order of `analyzers`.

    `groups` lists the expected groups, whose keys must be non-null. Each gets a row even if it
    is absent from `df`, and its other columns are preserved. Streaming DataFrames are supported
    as long as no analyzer is a `KeyAnalyzer`.
    """
    errors = {analyzer: analyzer.obstacle(df) for analyzer in analyzers}
    runnable = [analyzer for analyzer, error in errors.items() if error is None]
    row_analyzers = [
        analyzer for analyzer in runnable if isinstance(analyzer, RowAnalyzer)
    ]
    key_analyzers = [
        analyzer for analyzer in runnable if isinstance(analyzer, KeyAnalyzer)
    ]

    totals = _run_passes(
        df, row_analyzers, key_analyzers, [quoted(name) for name in by]
    )
    if groups is not None:
        totals = groups.join(totals, list(by), "left")

    agg_refs = {analyzer: f"_on_rows[{i}]" for i, analyzer in enumerate(row_analyzers)}
    agg_refs |= {analyzer: f"_on_keys[{i}]" for i, analyzer in enumerate(key_analyzers)}
    agg_sql = ", ".join(
        agg_refs.get(analyzer, _NULL_AGGREGATES_SQL) for analyzer in analyzers
    )
    agg_sql = (
        f"array({agg_sql})" if analyzers else f"array_repeat({_NULL_AGGREGATES_SQL}, 0)"
    )
    labels = [_build_metric_label(analyzer, errors[analyzer]) for analyzer in analyzers]
    return totals.withColumn(
        "_labels", collection_literal(labels, _LABELS_TYPE)
    ).selectExpr(
        *map(quoted, by if groups is None else groups.columns),
        f"zip_with(_labels, {agg_sql}, (label, figures) -> {_METRIC_SQL}) AS readings",
    )


def _build_metric_label(
    analyzer: Analyzer, error: str | None
) -> dict[str, str | float | None]:
    """Build the metadata for a reading that is known before any data is scanned."""
    return {
        "entity": analyzer.entity,
        "name": analyzer.name,
        "instance": analyzer.instance,
        "cause": error or analyzer.undefined_cause,
        "fallback": None if error else analyzer.value_without_rows,
    }


def _run_passes(
    df: DataFrame,
    row_analyzers: Sequence[RowAnalyzer],
    key_analyzers: Sequence[KeyAnalyzer],
    by: list[str],
) -> DataFrame:
    if not key_analyzers:
        return _run_row_pass(df, row_analyzers or [Size()], by)
    if not row_analyzers:
        return _run_key_pass(df, key_analyzers, by)
    combined = _run_row_pass(df, row_analyzers, by).unionByName(
        _run_key_pass(df, key_analyzers, by), allowMissingColumns=True
    )
    return combined.groupBy(*by).agg(
        *(
            F.first(name, ignorenulls=True).alias(name)
            for name in ("_on_rows", "_on_keys")
        )
    )


def _build_aggregate_array(
    aggregates: Iterable[MetricAggregates], alias: str
) -> Column:
    structs = ", ".join(
        f"named_struct('value', double({value}), 'measured_rows', bigint({measured_rows}), "
        f"'matching_rows', bigint({matching_rows}))"
        for value, measured_rows, matching_rows in aggregates
    )
    return F.expr(f"array({structs}) AS {alias}")


def _run_row_pass(
    df: DataFrame, analyzers: Sequence[RowAnalyzer], by: list[str]
) -> DataFrame:
    aggregates = (analyzer.figures(df) for analyzer in analyzers)
    return df.groupBy(*by).agg(_build_aggregate_array(aggregates, "_on_rows"))


def _run_key_pass(
    df: DataFrame, analyzers: Sequence[KeyAnalyzer], by: list[str]
) -> DataFrame:
    keys = list(dict.fromkeys(analyzer.key for analyzer in analyzers))
    aggregates = (
        analyzer.figures(
            f"if(_key_no = {keys.index(analyzer.key)}, _occurrences, NULL)"
        )
        for analyzer in analyzers
    )
    return (
        _count_key_occurrences(df, keys, by)
        .groupBy(*by)
        .agg(_build_aggregate_array(aggregates, "_on_keys"))
    )


def _count_key_occurrences(
    df: DataFrame, keys: Sequence[tuple[str, ...]], by: list[str]
) -> DataFrame:
    """Count the occurrences of each value of each key per group, in one scan and one shuffle.

    Different keys share a column where their parts have the same type, keeping shuffled rows
    narrow. An all-null key is kept as a row with a null count so that its group isn't dropped.
    """
    cases_by_slot: dict[tuple[str, int], list[str]] = defaultdict(list)
    for key_index, key in enumerate(keys):
        used_slots: Counter[str] = Counter()
        for name in key:
            data_type = get_column_type(df, name).simpleString()
            cases_by_slot[data_type, used_slots[data_type]].append(
                f"WHEN {key_index} THEN {quoted(name)}"
            )
            used_slots[data_type] += 1
    key_parts = {
        f"_part_{i}": F.expr(f"CASE _key_no {' '.join(cases)} END")
        for i, cases in enumerate(cases_by_slot.values())
    }
    all_null = " AND ".join(f"{part} IS NULL" for part in key_parts)
    return (
        df.selectExpr("*", f"explode(sequence(0, {len(keys) - 1})) AS _key_no")
        .withColumns(key_parts)
        .groupBy(*by, "_key_no", *key_parts)
        .agg(F.expr(f"if({all_null}, NULL, count(*)) AS _occurrences"))
    )
