"""Tests for SimHash fingerprints, edges and connected components against a brute-force reference."""

import re
from itertools import combinations
from random import Random

import pytest
import xxhash

from feedwarden.llm.components import connected_components
from feedwarden.llm.queries import near_duplicate_groups
from feedwarden.llm.simhash import drop_near_duplicates, build_fingerprint_edges
from feedwarden.operators import joins
from tests.helpers import collect_sorted, collect_rows, table
from tests.llm.odd_corpus import (
    collect_by_id,
    make_documents_df,
    generate_prose,
    read_texts_by_id,
)


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", text.encode().lower())
    shingles = [words[n : n + 4] for n in range(max(len(words) - 3, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << n for n in range(64) if 2 * sum(h >> n & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints, max_distance):
    components = {key: {key} for key in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            (fingerprints[left] ^ fingerprints[right]) % 2**64
        ).bit_count() <= max_distance:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {key: min(component) for key, component in components.items()}


def test_near_duplicate_groups_match_brute_force(spark, corpus):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in read_texts_by_id(corpus).items()
    }
    roots = reference_connected_components(fingerprints, 4)
    expected = {
        doc_id: (f"{bits:016x}", roots[doc_id]) for doc_id, bits in fingerprints.items()
    }
    assert collect_by_id(near_duplicate_groups(spark, corpus)) == expected


@pytest.mark.parametrize(
    ("distance", "cell_variants"), [(4, 10**6), (4, 30_000), (3, 10**6)]
)
def test_bucket_splitting_preserves_connected_components(
    spark, distance, cell_variants
):
    rng, fingerprints = Random(distance), set()
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]:
        for _ in range(90):
            flipped_bits = rng.sample(
                rng.choice([range(64), range(24, 64)]), rng.randint(2, 6)
            )
            fingerprints.add(
                ((centre ^ sum(1 << bit for bit in flipped_bits)) + 2**63) % 2**64
                - 2**63
            )

    edges_df = build_fingerprint_edges(
        table(spark, "fingerprint long", *fingerprints), distance, cell_variants
    )
    roots = reference_connected_components(
        {value: value for value in fingerprints}, distance
    )
    expected = {value: root for value, root in roots.items() if value != root}
    assert dict(collect_rows(connected_components(edges_df))) == expected


def test_long_chain_is_one_component(spark):
    nodes = Random(0).sample(range(200), 200)
    edges_df = table(
        spark, "a long, b long", *zip(nodes, nodes[1:]), (500, 500), (601, 600)
    )
    assert dict(collect_rows(connected_components(edges_df))) == dict.fromkeys(
        range(1, 200), 0
    ) | {601: 600}


def test_components_handle_hot_key_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 50)
    edges_df = table(
        spark, "a long, b long", (0, 1), (300, 301), *((1, n) for n in range(2, 200))
    )
    assert dict(collect_rows(connected_components(edges_df))) == dict.fromkeys(
        range(1, 200), 0
    ) | {301: 300}


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_prose(1, 3000)
    rows = [
        (5, text),
        (4, text + " more"),
        (4, text + " more"),
        (None, text),
        (None, "alone"),
    ]
    docs_df = make_documents_df(spark, *rows, (8, None), (7, " "), (5, "same id"))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    suffixes = collect_sorted(deduplicated_df, "doc_id", "right(text, 4)")
    assert suffixes == [(4, "more"), (5, "e id"), (7, " "), (None, "lone")]
