"""Rule-based quality filtering for documents and their source hosts."""

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.columns import column
from feedwarden.llm.corpus import select_doc_columns, filter_by_verdict
from feedwarden.llm.words import ASCII_WHITESPACE
from feedwarden.llm.workers import map_texts
from feedwarden.operators.joins import lookup_join
from feedwarden.workspace import materialize

TEXT_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
# Each rule is a SQL predicate over the text metrics that is true when a document fails.
BASE_RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
}
RULES = BASE_RULES | {
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
}

_SYMBOLS = b"#*$%&|<>"
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
_LEAST_PRIOR_DOCS, _MOST_PRIOR_DOCS = 2, 1000


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of `TEXT_METRICS` for the full text, all zero for null or blank text.

    Words are delimited by ASCII whitespace, and `word_chars` counts their code points. Blank lines
    are ignored. `n_repeat_words` counts the words covered by any repeated word trigram.
    """

    def compute_metrics(blocks: Iterator[list[bytes]]) -> Iterator[pa.Array]:
        metrics_type = pa.struct([(name, pa.int64()) for name in TEXT_METRICS])
        return (
            pa.array([_measure_text(text) for text in texts], metrics_type)
            for texts in blocks
        )

    return map_texts(
        text, compute_metrics, ", ".join(f"{name} long" for name in TEXT_METRICS)
    )


def extract_domain(url: Column) -> Column:
    """Return a URL's host, or the input if it is not a URL, lowercased and without "www."."""
    host = F.coalesce(F.try_parse_url(url, F.lit("HOST")), url)
    return F.nullif(F.regexp_replace(F.lower(host), r"^www\.", ""), F.lit(""))


def assess_hosts(outcomes: DataFrame, max_failure_rate: float = 0.5) -> DataFrame:
    """Aggregate (`host`, `failed`) rows into per-host counts, `host_rate` and `host_rejected`.

    `host_rate` is the host's failure rate, shrunk towards a beta prior fitted to all hosts. A host
    is rejected if its rate exceeds `max_failure_rate` and is more than two standard deviations
    above the prior mean, so neither a small sample nor a uniformly poor corpus causes rejection.
    """
    host_counts = materialize(
        outcomes.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("host_docs"), F.count_if("failed").alias("host_failures")
        )
    )
    prior_rate, prior_weight = _fit_beta_prior(host_counts)
    posterior_weight = F.col("host_docs") + prior_weight
    rate = (F.col("host_failures") + prior_rate * prior_weight) / posterior_weight
    is_outlier = (
        rate - 2 * F.sqrt(rate * (1 - rate) / (posterior_weight + 1)) > prior_rate
    )
    is_rejected = (rate > max_failure_rate) & is_outlier
    return host_counts.select(
        "*", rate.alias("host_rate"), is_rejected.alias("host_rejected")
    )


def assess_quality(
    docs: DataFrame,
    *,
    rules: Mapping[str, str] = RULES,
    max_host_failure_rate: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Evaluate each document against the quality rules and its host's failure rate.

    Return one row per input row, with `doc_id`, `text_hash`, the text metrics, `failed_rules`, the
    host assessment and `kept`.

    A document is kept if it passes every rule and its host isn't rejected. `host_col` holds URLs or
    host names; rows without one are checked against the rules only. Null text fails as too short,
    and duplicate rows are each counted. Other columns are ignored, and empty input produces empty
    output.
    """
    host = extract_domain(column(host_col).cast("string")).alias("host")
    metrics = select_doc_columns(docs, id_col, text_col, host).select(
        "doc_id",
        "text_hash",
        "host",
        compute_text_metrics(F.col("text")).alias("measures"),
    )
    failures = F.array(
        *(F.when(F.expr(predicate), name) for name, predicate in rules.items())
    )
    metrics = materialize(metrics.select("doc_id", "text_hash", "host", "measures.*"))
    rule_results = metrics.withColumn("failed_rules", F.array_compact(failures))

    failed = F.size("failed_rules") > 0
    hosts = assess_hosts(
        rule_results.select("host", failed.alias("failed")), max_host_failure_rate
    )
    joined = lookup_join(
        rule_results, hosts.drop("host_docs", "host_failures"), ["host"], "left"
    )
    joined = joined.fillna({"host_rejected": False})
    return joined.withColumn("kept", ~failed & ~F.col("host_rejected"))


def drop_low_quality(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Return the rows that pass `assess_quality`, unchanged and including duplicates."""
    verdicts = assess_quality(docs, id_col=id_col, text_col=text_col, host_col=host_col)
    return filter_by_verdict(docs, verdicts, id_col, text_col)


def _measure_text(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_starts = (
        [i for i, trigram in enumerate(trigrams) if counts[trigram] > 1]
        if len(counts) < len(trigrams)
        else []
    )
    return (
        len(words),
        len(text.translate(None, ASCII_WHITESPACE + _UTF8_CONTINUATIONS)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(3)}),
    )


def _fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate the beta prior's mean and weight (in documents) by the method of moments.

    Hosts are weighted equally regardless of size. The variance due to sampling noise is subtracted
    from the between-host variance.
    """
    rate = F.col("host_failures") / F.col("host_docs")
    mean, variance, sampling_noise = host_counts.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("host_docs"))
    ).first()
    if not variance or sampling_noise == 1:
        return mean or 0.0, _MOST_PRIOR_DOCS
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    weight = 1 / correlation - 1 if correlation > 0 else _MOST_PRIOR_DOCS
    return mean, min(max(weight, _LEAST_PRIOR_DOCS), _MOST_PRIOR_DOCS)
