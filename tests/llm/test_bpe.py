"""Tests that BPE encoding and decoding match the tokenizers library."""

import hashlib
import json
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedwarden.llm import bpe
from feedwarden.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY, token_round_trip
from feedwarden.llm.words import WordCache, split_words
from tests.helpers import collect_rows, table
from tests.llm.odd_corpus import (
    collect_by_id,
    make_documents_df,
    load_reference_tokenizer,
    read_texts_by_id,
)

parametrize_vocabularies = pytest.mark.parametrize(
    "name", [BYTE_VOCABULARY, WORD_VOCABULARY]
)
FRAGMENTS = [*" \n\t\r\x1c\x85\xa0\u2003\u0301'sTİΣé1.<|"]
FRAGMENTS += ["  ", "'ll", "aaa", "<|endoftext|>"]
texts = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
    "".join
)


@cache
def codecs(name):
    return bpe.Vocabulary.load(name), load_reference_tokenizer(name)


def assert_matches_reference_tokenizer(name, samples):
    vocabulary, reference = codecs(name)
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(samples, add_special_tokens=False)
    ]
    encoded = bpe.Encoder(vocabulary).encode([sample.encode() for sample in samples])
    assert encoded.to_pylist() == expected
    assert vocabulary.decode(encoded) == reference.decode_batch(
        expected, skip_special_tokens=False
    )


@parametrize_vocabularies
@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(texts, max_size=5))
def test_arbitrary_text_matches_reference(name, samples):
    assert_matches_reference_tokenizer(name, samples)


@parametrize_vocabularies
def test_unicode_characters_match_reference_in_every_position(name):
    characters = map(chr, [*range(0x3100), *range(0xE000, 0x110000, 97)])
    assert_matches_reference_tokenizer(
        name, [f"{c} a{c}b  {c}{c} .{c} 1{c}" for c in characters]
    )


@parametrize_vocabularies
def test_decoding_random_ids_matches_reference(name):
    vocabulary, reference = codecs(name)
    ids = (
        np.random.default_rng(0).integers(vocabulary.size + 500, size=(300, 9)).tolist()
    )
    assert vocabulary.decode(pa.array(ids)) == reference.decode_batch(
        ids, skip_special_tokens=False
    )


def test_round_trip_query_digests_match_reference(spark, corpus):
    def compute_digests(text):
        ids = reference.encode(text, add_special_tokens=False).ids
        payloads = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(
            hashlib.sha256(payload.encode()).hexdigest() for payload in payloads
        )

    reference = load_reference_tokenizer(WORD_VOCABULARY)
    expected = {
        doc_id: compute_digests(text)
        for doc_id, text in read_texts_by_id(corpus).items()
    }
    assert collect_by_id(token_round_trip(spark, corpus)) == expected


def test_column_functions_round_trip_text_and_handle_nulls(spark, vocabulary):
    docs_df = make_documents_df(spark, (None, " Ünï  code\n"), (1, None), (1, None))
    decoded = bpe.decode(bpe.encode(F.col("text"), vocabulary), vocabulary)
    assert collect_rows(docs_df.select(decoded)) == [" Ünï  code\n", "", ""]
    ids_df = table(spark, "ids array<int>", (None,), ([64, None, -1, 99_999, 65],))
    assert collect_rows(ids_df.select(bpe.decode(F.col("ids"), vocabulary))) == [
        "",
        "ab",
    ]


@pytest.mark.parametrize(
    "change", [{"normalizer": {"type": "NFKD"}}, {"pre_tokenizer": None}]
)
def test_rejects_unsupported_tokenizer_config(change):
    spec = json.loads(load_reference_tokenizer(BYTE_VOCABULARY).to_str()) | change
    with pytest.raises(ValueError, match="Unsupported"):
        bpe.Vocabulary(json.dumps(spec))


@pytest.mark.parametrize(
    ("capacity", "computed_again"), [(1000, []), (0, [b"b", b"a"])]
)
def test_word_cache_returns_same_values_after_eviction(capacity, computed_again):
    def double_words(words):
        cache_misses.extend(words)
        return pa.array([word * 2 for word in words], pa.binary())

    cache_misses = []
    word_cache = WordCache(double_words, capacity)
    assert word_cache.lookup(split_words([b"a b\ta"]).values).to_pylist() == [
        b"aa",
        b"bb",
        b"aa",
    ]
    assert word_cache.lookup(split_words([b"c", b"b a"]).values).to_pylist() == [
        b"cc",
        b"bb",
        b"aa",
    ]
    assert cache_misses == [b"a", b"b", b"c", *computed_again]
