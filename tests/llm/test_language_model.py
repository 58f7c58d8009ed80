"""Tests for the language model: exact counts, normalised probabilities and held-out performance."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from feedwarden.llm import language_model
from feedwarden.llm.language_model import score_documents, train_language_model
from feedwarden.llm.log_bilinear import (
    START_UNIT,
    UNITS,
    LogBilinear,
    build_contexts,
    init_parameters,
)
from feedwarden.llm.queries import language_scores
from tests.helpers import collect_sorted, collect_rows
from tests.llm.odd_corpus import (
    collect_by_id,
    make_documents_df,
    generate_prose,
    read_texts_by_id,
)


def test_counts_and_unigram_scores_are_exact(spark, corpus):
    tokens = {
        n: [*text.encode().lower().split(), None]
        for n, text in read_texts_by_id(corpus).items()
    }
    held_out_ids = {n for n in tokens if zlib.crc32(str(n).encode()) % 10 == 0}
    counts = Counter(token for n in tokens.keys() - held_out_ids for token in tokens[n])
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    actual = collect_by_id(language_scores(spark, corpus))
    assert actual.keys() == tokens.keys()
    for n, (*stats, base_score, score) in actual.items():
        n_known = sum(token in counts for token in tokens[n])
        assert stats == [n in held_out_ids, len(tokens[n]), n_known, counts.total()]
        expected = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens[n]
        )
        assert base_score == pytest.approx(expected, rel=1e-10)
        assert -math.inf < score < 0


def test_network_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_tables
):
    held_out_df = language_scores(spark, sample_tables).filter("held_out")
    assert (
        collect_rows(held_out_df, "sum(score - base_score) / sum(n_tokens)")[0] > 0.05
    )


def test_training_learns_from_context_and_stays_normalised():
    network = LogBilinear(np.ones(UNITS), init_parameters())
    rng = np.random.default_rng(0)
    units = np.tile([5, 700, 5, 3000], 100_000)
    contexts = build_contexts(units, np.array([0, len(units)]))
    assert contexts[:3].tolist() == [
        [START_UNIT, START_UNIT],
        [5, START_UNIT],
        [700, 5],
    ]
    network.train(contexts, units, rng)
    probs = 10 ** network.log10_probabilities(
        np.tile([5, 700], (UNITS, 1)), np.arange(UNITS)
    )
    assert probs.sum() == pytest.approx(1, abs=1e-4)
    assert probs[3000] > 0.5


def test_joined_and_broadcast_token_counts_give_same_results(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_MODELS_PER_SUM", 2)
    rows = [(n, generate_prose(n, 300)) for n in range(8)] + [
        (None, "a b"),
        (None, "a b"),
        (1, None),
    ]
    docs_df = make_documents_df(spark, *rows).coalesce(4)
    results = []
    for common_tokens in (0, 20, 10_000):
        model = train_language_model(docs_df, rounds=1, common_tokens=common_tokens)
        assert len(model.common.value.tokens) <= common_tokens
        tokens, counts = (
            column.combine_chunks() for column in model.counts.toArrow().columns
        )
        units, _ = model.common.value.find(tokens.cast("large_binary"))
        unseen_mass = model.common.value.unit_mass - np.bincount(
            units, counts.to_numpy() + 0.1, UNITS
        )
        is_shared = np.arange(UNITS) >= language_model._DEDICATED_UNITS
        np.testing.assert_allclose(unseen_mass, 0.1 * is_shared, atol=1e-9)
        scores_df = score_documents(docs_df, model)
        results.append(
            collect_sorted(
                scores_df, "doc_id", "n_tokens", "n_known", "round(unigram_score, 6)"
            )
        )
    assert results[0] == results[1] == results[2] and len(results[0]) == len(rows)
