"""Train a log-bilinear language model on a corpus and use it to score documents.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. The network
predicts *units* (token classes): each frequent token has a dedicated unit, and the rest are hashed
to shared units by their last three bytes. Within a shared unit, a token's probability is
proportional to its smoothed corpus count, with one pseudocount reserved for unseen tokens. The
model is therefore a proper distribution over a vocabulary that grows with the corpus and is stored
in a table.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.columns import column
from feedwarden.llm.corpus import select_doc_columns
from feedwarden.llm.log_bilinear import (
    UNITS,
    LogBilinear,
    build_contexts,
    init_parameters,
)
from feedwarden.llm.words import Words, split_words, to_list
from feedwarden.llm.workers import (
    iter_blocks,
    map_texts,
    prepare_workers,
    iter_text_blocks,
    encode_utf8,
)
from feedwarden.sources.formats import write_and_reread
from feedwarden.workspace import new_work_folder

SMOOTHING = 0.1

# Uppercase, so it cannot collide with a token from lowercased text.
_END_TOKEN = b"END"
_SHARED_UNITS = 1024
_DEDICATED_UNITS = UNITS - _SHARED_UNITS
_SUFFIX_BYTES = 3
_MAX_COMMON_TOKEN_LENGTH = 48
_COUNT_BUFFER_BYTES = 16 << 20
_MODELS_PER_SUM = 16


@dataclass(frozen=True)
class CommonTokens:
    """The most frequent tokens, by descending count, and the smoothed count of every unit."""

    tokens: pa.LargeBinaryArray
    counts: np.ndarray
    unit_mass: np.ndarray

    def find(
        self, distinct_tokens: pa.LargeBinaryArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up each token's unit and count. The count is 0 for tokens that are not common."""
        ranks = pc.index_in(distinct_tokens, self.tokens).fill_null(-1).to_numpy()
        units = ranks.copy()
        shared_indices = np.flatnonzero((ranks < 0) | (ranks >= _DEDICATED_UNITS))
        units[shared_indices] = _hash_to_shared_units(
            distinct_tokens.take(shared_indices)
        )
        return units, np.append(self.counts, 0)[ranks]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. Only `counts`, the `count` of every training `token`, has unbounded size."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    common: Broadcast[CommonTokens]
    parameters: np.ndarray


def train_language_model(
    docs: DataFrame,
    *,
    rounds: int = 3,
    common_tokens: int = 1 << 18,
    text_col: str = "text"
) -> LanguageModel:
    """Count all tokens, then train the network for one epoch.

    The epoch is split into `rounds`, each with twice as many texts as the previous one. In each
    round, every task trains its own replica and the parameters are averaged. At most
    `common_tokens` tokens of bounded length are broadcast, which reduces shuffling without
    affecting counts. Null is treated as empty text, duplicate rows are counted, and empty input
    gives an empty vocabulary.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select(encode_utf8(column(text_col)).alias("text"))
    counts = texts.mapInArrow(_count_tokens, "token binary, n long").groupBy("token")
    counts = write_and_reread(
        counts.agg(F.sum("n").alias("count")), new_work_folder(spark, "counts")
    )

    suffix = F.substring("token", -_SUFFIX_BYTES, _SUFFIX_BYTES)
    by_unit = counts.groupBy(_DEDICATED_UNITS + F.crc32(suffix) % _SHARED_UNITS)
    totals = np.array(
        by_unit.agg(F.sum("count"), F.count("*")).collect(), np.int64
    ).reshape(-1, 3)
    common = spark.sparkContext.broadcast(
        _select_common_tokens(counts, common_tokens, totals)
    )

    parameters = init_parameters()
    bucket = F.pmod(F.xxhash64("text"), F.lit(2**rounds - 1)) + 1
    for round_index in range(rounds):
        round_texts = texts.filter(F.shiftright(bucket, round_index) == 1)
        parameters = _train_round(round_texts, common, parameters, round_index)
    return LanguageModel(
        counts, *totals[:, 1:].sum(axis=0).tolist(), common, parameters
    )


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_tokens`, `n_known`, `unigram_score` and `score` per row.

    `score` is the model's log10 probability of the whole text; `unigram_score` uses only the
    smoothed counts. Null and empty texts consist of just the end token. Duplicate rows get the
    same scores, other columns are ignored, and empty input gives empty output.
    """
    common = model.common
    parameters = model.parameters

    def score_blocks(blocks: Iterator[list[bytes]]) -> Iterator[pa.Array]:
        network = LogBilinear(common.value.unit_mass, parameters)
        return (_score_block(texts, common.value, network) for texts in blocks)

    sums_schema = """n_tokens long, n_common long, log_counts double, log_units double,
        rare array<binary>, times array<long>"""
    scored = select_doc_columns(docs, id_col, text_col).select(
        "doc_id",
        "text_hash",
        map_texts(F.col("text"), score_blocks, sums_schema).alias("sums"),
    )
    row_id = F.monotonically_increasing_id().alias("row")
    scored = scored.select(row_id, "doc_id", "text_hash", "sums.*")
    scored = write_and_reread(scored, new_work_folder(docs.sparkSession, "scores"))

    rare_sums = (
        scored.select("row", F.inline(F.arrays_zip("rare", "times")))
        .join(model.counts.withColumnRenamed("token", "rare"), "rare")
        .groupBy("row")
        .agg(
            F.sum("times").alias("n_rare"),
            F.sum(F.col("times") * F.log10(F.col("count") + SMOOTHING)).alias(
                "log_rare"
            ),
        )
    )
    n_known = F.col("n_common") + F.coalesce("n_rare", F.lit(0))
    log_unseen = (F.col("n_tokens") - n_known) * math.log10(SMOOTHING)
    log_counts = F.col("log_counts") + F.coalesce("log_rare", F.lit(0)) + log_unseen
    log_total = math.log10(model.n_tokens + SMOOTHING * (model.n_distinct + 1))
    return scored.join(rare_sums, "row", "left").select(
        "doc_id",
        "text_hash",
        "n_tokens",
        n_known.alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("unigram_score"),
        (log_counts + F.col("log_units")).alias("score"),
    )


def _tokenize(texts: list[bytes]) -> Words:
    return split_words([b"%b %b" % (text.lower(), _END_TOKEN) for text in texts])


def _hash_to_shared_units(tokens: pa.LargeBinaryArray) -> np.ndarray:
    suffixes = pc.binary_slice(tokens, -_SUFFIX_BYTES).dictionary_encode()
    hashes = np.fromiter(map(zlib.crc32, to_list(suffixes.dictionary)), np.int64)
    return (_DEDICATED_UNITS + hashes % _SHARED_UNITS)[suffixes.indices.to_numpy()]


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks = iter_text_blocks(batch["text"] for batch in batches)
    partial_counts = (_tokenize(texts).values.value_counts() for texts in blocks)
    for buffered in iter_blocks(
        partial_counts, lambda array: array.nbytes, _COUNT_BUFFER_BYTES
    ):
        tokens, counts = pa.concat_arrays(buffered).flatten()
        encoded = tokens.dictionary_encode()
        sums = np.bincount(encoded.indices, counts).astype(np.int64)
        yield pa.record_batch(
            [encoded.dictionary.cast(pa.binary()), sums], names=["token", "n"]
        )


def _select_common_tokens(
    counts: DataFrame, most: int, totals: np.ndarray
) -> CommonTokens:
    """Select the highest-frequency tokens, up to `most`, and compute each unit's smoothed count.

    Each row of `totals` holds a shared unit and the total and distinct counts of all tokens whose
    suffix hashes to it.
    """
    short_tokens = counts.filter(F.length("token") <= _MAX_COMMON_TOKEN_LENGTH)
    # Find the cutoff with a histogram of a few hundred bins; a top-k would collect k rows per task.
    count_bin = F.floor(8 * F.log2("count"))
    histogram = sorted(short_tokens.groupBy(count_bin).count().collect(), reverse=True)
    cutoff = np.searchsorted(
        np.cumsum([size for _, size in histogram]), most, side="right"
    )
    selected = short_tokens.filter(
        count_bin.isin([bin_id for bin_id, _ in histogram[:cutoff]])
    ).toArrow()
    selected = selected.sort_by([("count", "descending"), ("token", "ascending")])
    tokens = selected["token"].combine_chunks().cast(pa.large_binary())
    dedicated_counts = selected["count"].to_numpy()[:_DEDICATED_UNITS]

    unit_counts, unit_sizes = np.zeros((2, UNITS), np.int64)
    unit_counts[totals[:, 0]], unit_sizes[totals[:, 0]] = totals[:, 1], totals[:, 2]
    unit_counts[: len(dedicated_counts)], unit_sizes[: len(dedicated_counts)] = (
        dedicated_counts,
        1,
    )
    overcounted_units = _hash_to_shared_units(tokens[: len(dedicated_counts)])
    np.subtract.at(unit_counts, overcounted_units, dedicated_counts)
    np.subtract.at(unit_sizes, overcounted_units, 1)
    unit_sizes[_DEDICATED_UNITS:] += 1
    return CommonTokens(
        tokens, selected["count"].to_numpy(), unit_counts + SMOOTHING * unit_sizes
    )


def _train_round(
    texts: DataFrame,
    common: Broadcast[CommonTokens],
    parameters: np.ndarray,
    round_index: int,
) -> np.ndarray:
    """Train one replica per task from `parameters` and average them, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = LogBilinear(common.value.unit_mass, parameters)
        n_tokens = 0
        rng = np.random.default_rng([round_index, TaskContext.get().partitionId()])
        for block in iter_text_blocks(batch["text"] for batch in batches):
            tokens = _tokenize(block)
            encoded = tokens.values.dictionary_encode()
            units = common.value.find(encoded.dictionary)[0][encoded.indices.to_numpy()]
            network.train(build_contexts(units, tokens.borders), units, rng)
            n_tokens += len(units)
        yield from _serialize_weighted_sum(
            n_tokens, network.parameters.astype(float) * n_tokens
        )

    sums = texts.mapInArrow(train_partition, "tokens long, sum binary")
    n_partitions = texts.rdd.getNumPartitions()
    while n_partitions > 1:
        n_partitions = math.ceil(n_partitions / _MODELS_PER_SUM)
        sums = sums.repartition(n_partitions).mapInArrow(
            lambda b: _serialize_weighted_sum(*_merge_weighted_sums(b)), sums.schema
        )
    n_tokens, weighted_sum = _merge_weighted_sums(sums.toArrow().to_batches())
    return (weighted_sum / n_tokens).astype(np.float32) if n_tokens else parameters


def _serialize_weighted_sum(tokens: int, total: np.ndarray) -> Iterator[pa.RecordBatch]:
    if tokens:
        yield pa.record_batch(
            {"tokens": [tokens], "sum": [total.astype(np.float32).tobytes()]}
        )


def _merge_weighted_sums(batches: Iterator[pa.RecordBatch]) -> tuple[int, np.ndarray]:
    n_tokens, total = 0, np.zeros(1)
    for row in (row for batch in batches for row in batch.to_pylist()):
        n_tokens = n_tokens + row["tokens"]
        total = total + np.frombuffer(row["sum"], np.float32)
    return n_tokens, total


def _score_block(
    texts: list[bytes], common: CommonTokens, network: LogBilinear
) -> pa.Array:
    """Return each text's partial sums and the rare tokens whose counts still need to be joined."""
    tokens = _tokenize(texts)
    encoded = tokens.values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    n_codes = len(encoded.dictionary)
    units, counts = common.find(encoded.dictionary)
    log_counts = np.where(counts > 0, np.log10(counts + SMOOTHING), 0)[codes]
    units = units[codes]
    is_common = (counts > 0)[codes]
    log_units = network.log10_probabilities(
        build_contexts(units, tokens.borders), units
    )
    log_units = log_units - np.log10(np.maximum(common.unit_mass, SMOOTHING))[units]

    starts = tokens.borders[:-1]
    sizes = np.diff(tokens.borders)
    text_token_keys = np.repeat(np.arange(len(texts)) * n_codes, sizes) + codes
    rare_keys, rare_counts = np.unique(text_token_keys[~is_common], return_counts=True)
    offsets = np.searchsorted(rare_keys, np.arange(len(texts) + 1) * n_codes)
    sums = {
        "n_tokens": sizes,
        "n_common": np.add.reduceat(is_common, starts, dtype=np.int64),
        "log_counts": np.add.reduceat(log_counts, starts),
        "log_units": np.add.reduceat(log_units, starts),
        "rare": pa.ListArray.from_arrays(
            offsets, encoded.dictionary.take(rare_keys % n_codes).cast(pa.binary())
        ),
        "times": pa.ListArray.from_arrays(offsets, rare_counts),
    }
    return pa.StructArray.from_arrays(list(sums.values()), list(sums))
