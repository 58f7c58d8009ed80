"""Document toxicity classification with a string-kernel support vector machine."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.functions.columns import column
from feedwarden.llm.corpus import select_doc_columns
from feedwarden.llm.sentence_svm import SentenceSvm, fit_sentence_svm
from feedwarden.llm.string_kernel import SubsequenceKernel
from feedwarden.llm.workers import map_texts, encode_utf8
from feedwarden.workspace import materialize

THRESHOLD = 0.7


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 3000,
    sample_bytes: int = 8 << 20,
    n_landmarks: int = 256,
    cost: float = 1.0,
    kernel: SubsequenceKernel = SubsequenceKernel(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> SentenceSvm:
    """Train the classifier on full documents or single sentences with binary (0/1) `labels`.

    Training uses a deterministic stratified sample of at most `sample_rows` distinct texts and
    `sample_bytes` bytes, with a third of each limit reserved for toxic texts. Null labels and
    labels with no matching document are ignored, and a text with conflicting labels counts as
    toxic. Unless both classes are present, the model classifies every text as non-toxic.
    """
    texts = select_doc_columns(docs, id_col, text_col)
    doc_labels = (
        labels.groupBy(column(id_col).cast("long").alias("doc_id"))
        .agg(F.max(column(label_col).cast("boolean")).alias("toxic"))
        .join(texts.select("doc_id"), "doc_id", "left_semi")
    )
    sort_keys = (F.xxhash64("doc_id"), "doc_id")
    positives = doc_labels.filter("toxic").orderBy(*sort_keys).limit(sample_rows // 3)
    negatives = (
        doc_labels.filter("NOT toxic")
        .orderBy(*sort_keys)
        .limit(sample_rows - sample_rows // 3)
    )
    sampled_docs = texts.join(
        F.broadcast(materialize(positives.union(negatives))), "doc_id"
    )
    deduped_docs = sampled_docs.groupBy("doc_id", "toxic").agg(
        F.max("text").alias("text")
    )
    distinct_texts = deduped_docs.groupBy("text").agg(F.max("toxic").alias("toxic"))

    text_bytes = F.octet_length("text")
    byte_budget = F.when(F.col("toxic"), 1).otherwise(2) * sample_bytes / 3
    cumulative_bytes = F.sum(text_bytes).over(
        Window.partitionBy("toxic").orderBy(F.xxhash64("text"))
    )
    within_budget = (
        distinct_texts.filter(text_bytes <= byte_budget)
        .withColumn("fits", cumulative_bytes <= byte_budget)
        .filter("fits")
    )
    sample = sorted(within_budget.select(encode_utf8(F.col("text")), "toxic").collect())
    sampled_texts = [bytes(text) for text, _ in sample]
    is_toxic = [row.toxic for row in sample]
    return fit_sentence_svm(sampled_texts, is_toxic, kernel, n_landmarks, cost)


def score_toxicity(text: Column, model: SentenceSvm) -> Column:
    """Return the probability that the full text is toxic. Nulls score as empty text (low)."""

    def score_blocks(blocks: Iterator[list[bytes]]) -> Iterator[pa.Array]:
        return map(pa.array, model.probabilities(blocks))

    return map_texts(text, score_blocks, "double")


def drop_toxic(
    docs: DataFrame,
    model: SentenceSvm,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below `threshold`, unmodified and including duplicates.

    Null and empty texts are kept. No columns are added, so names cannot collide, and no shuffle is
    required.
    """
    return docs.filter(score_toxicity(column(text_col), model) < threshold)
