"""Tests for text quality metrics against a reference implementation, and for host rejection."""

import re
from collections import Counter

import numpy as np
import pytest

from feedwarden.llm.quality import assess_quality, drop_low_quality, assess_hosts
from feedwarden.llm.queries import quality_verdicts
from feedwarden.sources.formats import read_table
from tests.helpers import collect_sorted, collect_rows, table
from tests.llm.odd_corpus import (
    collect_by_id,
    generate_prose,
    read_texts_by_id,
    with_clashing_columns,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_quality_metrics(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = [tuple(words[n : n + 3]) for n in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_word_count = sum(
        any(trigram_counts[trigram] > 1 for trigram in trigrams[max(n - 2, 0) : n + 1])
        for n in range(len(words))
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(line in lines[:n] for n, line in enumerate(lines)),
        repeated_word_count,
        len(words) < 50 or 100 * repeated_word_count > 50 * len(words),
    )


def make_outcomes_df(spark, **counts_by_host):
    rows = ((host, *counts) for host, counts in counts_by_host.items())
    counts_df = table(spark, "host string, failures int, docs int", *rows)
    failed_expr = "explode(transform(sequence(1, docs), n -> n <= failures)) AS failed"
    return counts_df.selectExpr("host", failed_expr)


def test_quality_metrics_match_reference(spark, corpus):
    actual = collect_by_id(quality_verdicts(spark, corpus))
    expected = {
        doc_id: reference_quality_metrics(text)
        for doc_id, text in read_texts_by_id(corpus).items()
    }
    assert {doc_id: row[:6] for doc_id, row in actual.items()} == expected
    assert not any(row[5] and row[6] for row in actual.values())


def test_additional_rules_agree_with_quality_labels(spark, sample_tables):
    verdicts_df = quality_verdicts(spark, sample_tables).filter("NOT base_failed")
    labeled_df = verdicts_df.join(read_table(spark, sample_tables, "labels"), "doc_id")
    assert collect_rows(labeled_df, "avg(int(int(kept) = quality))")[0] > 0.99


def test_shrinkage_reduces_host_rate_error(spark):
    rng = np.random.default_rng(0)
    true_rates = rng.beta(2, 10, 300)
    doc_counts = rng.integers(1, 25, 300)
    failures = rng.binomial(doc_counts, true_rates)
    hosts = {
        f"{n:03}": pair
        for n, pair in enumerate(zip(failures.tolist(), doc_counts.tolist()))
    }
    estimates = [
        rate
        for _, rate in collect_sorted(
            assess_hosts(make_outcomes_df(spark, **hosts)), "host", "host_rate"
        )
    ]
    np.testing.assert_allclose(estimates, (failures + 2) / (doc_counts + 12), atol=0.08)
    assert (
        np.square(estimates - true_rates).sum()
        < np.square(failures / doc_counts - true_rates).sum() / 2
    )


@pytest.mark.parametrize(
    ("hosts", "rejected"),
    [
        (
            {"farm": (180, 200), "unlucky": (1, 1)}
            | {f"h{n}": (n, 60) for n in range(12)},
            ["farm"],
        ),
        ({"a": (90, 100), "b": (91, 100), "c": (89, 100)}, []),
        ({"only": (10, 10)}, []),
        ({"a": (1, 1), "b": (0, 1)}, []),
    ],
)
def test_host_is_rejected_only_with_sufficient_evidence(spark, hosts, rejected):
    assert (
        collect_rows(
            assess_hosts(make_outcomes_df(spark, **hosts)).filter("host_rejected"),
            "host",
        )
        == rejected
    )


def test_valid_documents_from_rejected_host_are_dropped(spark):
    rows = [(n, generate_prose(n, 60), f"site{n % 6}") for n in range(120)]
    rows += [(200 + n, "buy now", f"https://www.Farm.example/{n}") for n in range(60)]
    rows += [
        (300, generate_prose(1, 60), "http://farm.example/good"),
        (0, None, "site0"),
    ]
    rows += [(None, generate_prose(2, 60), None)] * 2
    docs_df = with_clashing_columns(
        table(spark, "doc_id long, text string, source string", *rows)
    )
    columns = ("host", "failed_rules", "host_rejected", "kept")
    assert collect_rows(assess_quality(docs_df).filter("doc_id = 300"), *columns) == [
        ("farm.example", [], True, False)
    ]
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert Counter(collect_rows(filtered_df, "doc_id")) == Counter(
        [*range(120), None, None]
    )
