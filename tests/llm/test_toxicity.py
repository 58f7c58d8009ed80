"""Tests for the string kernel against a reference, and for the classifier on unseen text.

The insults and their obfuscated variants are synthetic test data.
"""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedwarden.llm.queries import fit_toxicity_model, toxicity_scores
from feedwarden.llm.string_kernel import Landmarks, SubsequenceKernel
from feedwarden.llm.toxicity import THRESHOLD, drop_toxic, train_toxicity
from feedwarden.sources.formats import read_table
from tests.helpers import collect_sorted, collect_rows, table
from tests.llm.odd_corpus import (
    collect_by_id,
    make_documents_df,
    generate_prose,
    read_texts_by_id,
)

WORDS = ["idiot", "idxiot", "banana", "ab", "a", "", "ñandú", "mississippi"]
INSULTS = ["numbskull", "dimwit", "blockhead"]


def reference_kernel(left, right, kernel):
    def featurize(word):
        padded, weights = f"^{word}$", Counter()
        for indices in combinations(range(len(padded)), kernel.length):
            if (
                gaps := indices[-1] - indices[0] + 1 - kernel.length
            ) <= kernel.most_gaps:
                weights["".join(padded[n] for n in indices)] += kernel.decay**gaps
        return {
            key: value / math.hypot(*weights.values()) for key, value in weights.items()
        }

    right_features = featurize(right)
    return (
        sum(
            value * right_features.get(key, 0) for key, value in featurize(left).items()
        )
        ** kernel.degree
    )


@pytest.mark.parametrize(
    "kernel", [SubsequenceKernel(), SubsequenceKernel(2, 9, 0.5, 1)]
)
def test_kernel_and_nystrom_map_match_reference(kernel):
    landmarks = Landmarks(WORDS, kernel)
    expected = [
        [reference_kernel(left, right, kernel) for right in WORDS] for left in WORDS
    ]
    np.testing.assert_allclose(landmarks.matrix(WORDS), expected, atol=1e-6)
    features = landmarks.matrix(WORDS) @ landmarks.whitening()
    np.testing.assert_allclose(features @ features.T, expected, atol=1e-4)


@pytest.fixture(scope="module")
def model(spark):
    """Train a toxicity model on single sentences, every fifth of which contains an insult."""
    sentences = [
        (
            n,
            f"{generate_prose(n, 4)} {INSULTS[n % 3] * (n % 5 == 0)} {generate_prose(-n, 4)}".replace(
                ".", ""
            ),
        )
        for n in range(600)
    ]
    labels_df = table(
        spark, "doc_id long, toxic int", *((n, int(n % 5 == 0)) for n in range(700))
    )
    return train_toxicity(make_documents_df(spark, *sentences), labels_df)


@pytest.mark.parametrize(
    "insult",
    [
        "DIMWIT!",
        "d i m w i t",
        "d.i.m.w.i.t",
        "dim-wit",
        "dimxwit",
        "numbskulll",
        "bloc_khead",
    ],
)
def test_detects_obfuscated_insults(model, insult):
    (scores,) = model.probabilities(
        [[f"you {insult} bake".encode(), b"you timid wit bake", b""]]
    )
    assert scores[0] >= THRESHOLD > max(scores[1:])


def test_drop_toxic_does_not_truncate_long_texts(spark, model):
    long_text = generate_prose(9, 200_000)
    rows = [
        (1, None),
        (2, long_text),
        (3, f"{long_text} dimwit. blockhead"),
        (None, "ba"),
        (None, "ba"),
    ]
    docs_df = make_documents_df(spark, *rows)
    filtered_df = drop_toxic(docs_df, model)
    assert (filtered_df.columns, collect_sorted(filtered_df, "doc_id")) == (
        docs_df.columns,
        [1, 2, None, None],
    )


def test_held_out_recall_and_false_positive_rate(spark, large_tables):
    scores_df = toxicity_scores(spark, large_tables).filter("held_out")
    labeled_df = scores_df.join(read_table(spark, large_tables, "labels"), "doc_id")
    confusion_matrix = Counter(collect_rows(labeled_df, "toxic", "predicted"))
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]


def test_held_out_labels_do_not_leak_into_training(spark, sample_tables):
    docs_df, labels_df = (
        read_table(spark, sample_tables, name) for name in ("documents", "labels")
    )
    flipped_label = F.expr("if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    baseline_model = fit_toxicity_model(docs_df, labels_df)
    flipped_model = fit_toxicity_model(
        docs_df.repartition(3), labels_df.withColumn("toxic", flipped_label)
    )
    assert baseline_model.landmarks.words == flipped_model.landmarks.words
    np.testing.assert_allclose(baseline_model.dual, flipped_model.dual)


@pytest.mark.parametrize("folder", ["odd_corpus", "empty_corpus"])
def test_scores_are_low_without_toxic_labels(spark, request, folder):
    folder = request.getfixturevalue(folder)
    scores = collect_by_id(
        toxicity_scores(spark, folder), "doc_id", "score", "predicted"
    )
    assert scores.keys() == read_texts_by_id(folder).keys()
    assert all(
        0 <= score < 0.1 and predicted == 0 for score, predicted in scores.values()
    )
