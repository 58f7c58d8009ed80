"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within a Hamming radius only if they share a bit-flipped variant within half
that radius of both. Each fingerprint therefore emits all such variants (2,081 for a radius of 4),
equal variants are shuffled to the same task, and colliding fingerprints are verified there.

Variants are not expanded before the shuffle. The shuffle key is a *cell*, the low bits of a
variant, and one row represents all of a fingerprint's variants in that cell; the receiving task
expands them. Oversized cells are split on additional bits, which distributes both a large corpus
and a skewed cluster of near duplicates across tasks.
"""

import math
from collections.abc import Iterator
from functools import cache
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.columns import collection_literal
from feedwarden.llm.components import connected_components
from feedwarden.llm.corpus import select_doc_columns, filter_by_verdict
from feedwarden.llm.workers import iter_blocks, map_texts, prepare_workers
from feedwarden.operators.joins import lookup_join, union_all
from feedwarden.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
MAX_CELL_VARIANTS = 2_000_000

_SEED = 42
_HASHES_PER_STEP = 50_000
_BITS_PER_LEVEL = 10
_LINKS_PER_FOREST = 1_000_000
# Fibonacci hashing constant: an odd multiplier (2**64 / golden ratio) that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash fingerprint of the full text as a long.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A bit is set if it is set in the
    XXH64 hash of more than half the shingles. A short text forms a single shingle; null and blank
    texts hash to zero.
    """

    def fingerprint_blocks(blocks: Iterator[list[bytes]]) -> Iterator[pa.Array]:
        for texts in blocks:
            packed = b"".join(
                _compute_fingerprint(text, shingle_words) for text in texts
            )
            yield pa.array(np.frombuffer(packed, np.int64))

    return map_texts(text, fingerprint_blocks, "long")


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `fingerprint`, `component_id` and `kept` for each input row.

    Fingerprints within Hamming distance `max_distance` are connected. `component_id` is the
    smallest id in the connected component (nulls last), and `kept` flags that document. Duplicate
    rows get identical results, and null and blank texts share a component. Other columns are
    ignored, and empty input produces empty output.
    """
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    texts = select_doc_columns(docs, id_col, text_col)
    hashed_docs = materialize(texts.select("doc_id", "text_hash", fingerprint))
    sort_key = F.struct(F.isnull("doc_id").alias("is_last"), "doc_id", "text_hash")
    fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("copies")
        )
    )
    roots = connected_components(
        build_fingerprint_edges(fingerprints.select("fingerprint"), max_distance)
    )

    members = fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = materialize(members.withColumn("root", F.coalesce("root", "fingerprint")))
    components = members.groupBy("root").agg(
        F.min("first").alias("leader"), F.sum("copies").alias("n")
    )
    duplicates = lookup_join(members, components.filter("n > 1").drop("n"), ["root"])
    canonical_key = F.coalesce("leader", sort_key)
    return lookup_join(
        hashed_docs, duplicates.select("fingerprint", "leader"), ["fingerprint"], "left"
    ).select(
        *hashed_docs.columns,
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == sort_key).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Keep one unmodified row from each component found by `find_near_duplicates`."""
    verdicts = find_near_duplicates(docs, id_col=id_col, text_col=text_col)
    return filter_by_verdict(docs, verdicts, id_col, text_col, once=True)


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int,
    max_cell_variants: int = MAX_CELL_VARIANTS,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connectivity as all pairs within `max_distance` bits.

    `fingerprints` must be distinct. A task holds at most `max_cell_variants` variants at a time.
    """
    prepare_workers(fingerprints.sparkSession)
    half_radius = math.ceil(max_distance / 2)

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (
            _find_colliding_pairs(
                members.values.to_numpy(), cell.as_py(), cell_bits.as_py(), max_distance
            )
            for batch in batches
            for cell_bits, cell, members in zip(*batch.columns)
        )
        for block in iter_blocks(pairs, len, _LINKS_PER_FOREST):
            yield pa.record_batch(
                _to_star_edges(np.concatenate(block)), names=["a", "b"]
            )

    cells = union_all(
        _partition_into_cells(fingerprints, half_radius, max_cell_variants)
    ).groupBy("bits", "cell")
    candidate_cells = cells.agg(F.collect_list("fingerprint").alias("members")).filter(
        "size(members) > 1"
    )
    return candidate_cells.mapInArrow(build_edges, "a long, b long")


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted_words = (
        islice(words, n, None) for n in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


@cache
def _bit_flip_masks(low: int, high: int, most: int) -> np.ndarray:
    """Return all masks with up to `most` bits set in [`low`, `high`), ordered by popcount."""
    bit_sets = (
        bits for n in range(most + 1) for bits in combinations(range(low, high), n)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    ).view(np.int64)


def _low_bit_mask(n_bits: int) -> int:
    return (1 << n_bits) - 1 if n_bits < 64 else -1


def _partition_into_cells(
    fingerprints: DataFrame, half_radius: int, max_cell_variants: int
) -> Iterator[DataFrame]:
    """Yield (`bits`, `cell`, `fingerprint`) DataFrames that cover each variant exactly once."""
    assignments = fingerprints.select(
        "fingerprint", F.lit(0).cast("long").alias("flipped")
    )
    remaining_flips = half_radius - F.bit_count("flipped")
    # Size the first level so that the average cell is at most 25% full.
    n_cells = (
        4
        * fingerprints.count()
        * len(_bit_flip_masks(0, 64, half_radius))
        // max_cell_variants
    )
    levels = range(max(n_cells.bit_length(), _BITS_PER_LEVEL), 64, _BITS_PER_LEVEL)
    for prev_bits, cell_bits in pairwise([0, *levels, 64]):
        masks = [
            _bit_flip_masks(prev_bits, cell_bits, n).tolist()
            for n in range(half_radius + 1)
        ]
        assignments = assignments.withColumn(
            "flip",
            F.explode(collection_literal(masks, "array<array<long>>")[remaining_flips]),
        )
        flipped = F.col("flipped").bitwiseOR(F.col("flip"))
        cell = flipped.bitwiseXOR(F.col("fingerprint")).bitwiseAND(
            _low_bit_mask(cell_bits)
        )
        assignments = assignments.select(
            "fingerprint", flipped.alias("flipped"), cell.alias("cell")
        )

        variant_counts = collection_literal(
            [len(_bit_flip_masks(cell_bits, 64, n)) for n in range(half_radius + 1)],
            "array<long>",
        )
        cell_sizes = assignments.groupBy("cell").agg(
            F.sum(variant_counts[remaining_flips]).alias("variants")
        )
        oversized_cells = materialize(
            cell_sizes.filter(F.col("variants") > max_cell_variants).select("cell")
        )
        is_last_level = cell_bits == 64 or oversized_cells.isEmpty()
        finalized = (
            assignments
            if is_last_level
            else lookup_join(assignments, oversized_cells, ["cell"], "left_anti")
        )
        yield finalized.select(F.lit(cell_bits).alias("bits"), "cell", "fingerprint")
        if is_last_level:
            return
        assignments = materialize(
            lookup_join(assignments, oversized_cells, ["cell"], "left_semi")
        )


def _find_colliding_pairs(
    fingerprints: np.ndarray, cell: int, cell_bits: int, max_distance: int
) -> np.ndarray:
    """Expand one cell's variants and return colliding fingerprint pairs within `max_distance`."""
    half_radius = math.ceil(max_distance / 2)
    used_flips = _hamming_distances(fingerprints & _low_bit_mask(cell_bits), cell)
    hamming_balls = [
        (fingerprints[used_flips == n], _bit_flip_masks(cell_bits, 64, half_radius - n))
        for n in range(half_radius + 1)
    ]
    variants = np.concatenate(
        [(centers[:, None] ^ masks).ravel() for centers, masks in hamming_balls]
    )
    variants &= ~_low_bit_mask(cell_bits)
    variants |= cell
    sorted_variants = np.sort(variants)
    shared_variants = sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]]
    pairs = [np.empty((0, 2), np.int64)]
    if not len(shared_variants):
        return pairs[0]

    bloom_filter = np.zeros(1 << 16, bool)
    bloom_filter[shared_variants.view(np.uint64) * _HASH_MULTIPLIER >> 48] = True
    candidate_idx = np.flatnonzero(
        bloom_filter[variants.view(np.uint64) * _HASH_MULTIPLIER >> 48]
    )
    candidate_idx = candidate_idx[np.argsort(variants[candidate_idx])]
    candidates = np.concatenate(
        [np.repeat(centers, len(masks)) for centers, masks in hamming_balls]
    )[candidate_idx]
    variants = variants[candidate_idx]
    for offset in range(1, len(candidates)):
        collision_idx = np.flatnonzero(variants[offset:] == variants[:-offset])
        match_idx = collision_idx[
            _hamming_distances(
                candidates[collision_idx], candidates[collision_idx + offset]
            )
            <= max_distance
        ]
        pairs.append(
            np.column_stack([candidates[match_idx], candidates[match_idx + offset]])
        )
        # If all adjacent collisions match (always true for an even radius), they already connect
        # all fingerprints that share a variant.
        if len(collision_idx) == (len(match_idx) if offset == 1 else 0):
            break
    return np.concatenate(pairs)


def _hamming_distances(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _to_star_edges(pairs: np.ndarray) -> list[np.ndarray]:
    """Reduce pairs to distinct edges from each node to the smallest node in its component."""
    nodes, edges = np.unique(pairs, return_inverse=True)
    parents = np.arange(len(nodes))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(parents, edges.max(axis=1), edges.min(axis=1))
        while (parents != (grandparents := parents[parents])).any():
            parents = grandparents
        edges = parents[edges]
    is_child = parents != np.arange(len(nodes))
    return [nodes[is_child], nodes[parents[is_child]]]
