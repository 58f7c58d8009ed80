"""Queries that run the corpus operators on a directory of tables, hashing large outputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.llm import bpe
from feedwarden.llm.chat_trees import build_chat_trees, decode_chat_trees
from feedwarden.llm.corpus import assign_fold
from feedwarden.llm.exact_dedup import find_exact_duplicates
from feedwarden.llm.language_model import score_documents, train_language_model
from feedwarden.llm.license_templates import BASE_TEMPLATES
from feedwarden.llm.licenses import scan_licenses
from feedwarden.llm.packing import pack_documents
from feedwarden.llm.quality import BASE_RULES, assess_quality
from feedwarden.llm.sentence_svm import SentenceSvm
from feedwarden.llm.simhash import find_near_duplicates
from feedwarden.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity
from feedwarden.llm.warc import PAGE_ID_FIELD, read_warc, resolve_revisits, write_warc
from feedwarden.sources.formats import read_table
from feedwarden.workspace import new_work_folder

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"

_LOWERCASE_TEXT_SQL = """translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back and return each page's payload metadata."""
    archive_dir = new_work_folder(spark, "archives")
    write_warc(read_table(spark, sf_dir, "pages"), archive_dir)
    records = read_warc(spark, archive_dir).select(
        F.col("fields")[PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "record_id",
        "refers_to",
    )
    return resolve_revisits(records).select(
        "page_id",
        F.coalesce("payload_bytes", "original.payload_bytes").alias("payload_bytes"),
        F.coalesce("payload_digest", "original.payload_digest").alias("payload_digest"),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


WARC_ROUND_TRIP_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
digests AS (
    SELECT page_id, strlen(payload) AS payload_bytes, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        nullif(min(page_id) OVER (PARTITION BY payload), page_id) AS refers_to
    FROM payloads)
SELECT page_id, payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[n:n + 4])::INT + 1]
        FOR n IN range(1, 160, 5)], '') AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM digests
"""


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id of the document to keep."""
    return find_exact_duplicates(read_table(spark, sf_dir, "documents")).drop(
        "text_hash"
    )


EXACT_DUPLICATE_GROUPS_SQL = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS content FROM documents)
WINDOW copies AS (PARTITION BY content)
"""


def chat_digests(turns: DataFrame) -> DataFrame:
    """Encode conversations as chat trees, then decode and hash each conversation."""
    vocabulary = bpe.Vocabulary.load(BYTE_VOCABULARY)
    lines = F.transform(
        "turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    return decode_chat_trees(build_chat_trees(turns, vocabulary), vocabulary).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> SentenceSvm:
    """Train the toxicity classifier, holding out one third of the labels."""
    return train_toxicity(docs, labels.filter(~_label_is_held_out()))


def _label_is_held_out() -> Column:
    return assign_fold(F.col("doc_id"), 3) == 1


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    score = score_toxicity(F.col("text"), model)
    scored = docs.select(
        "doc_id", _label_is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    groups = find_near_duplicates(read_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", fingerprint, "component_id")


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's detected licences and match positions for the three base templates."""
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_TEMPLATES)
    )
    scanned = scan_licenses(read_table(spark, sf_dir, "documents"))
    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text metrics, failed rules and host assessment."""
    return assess_quality(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", F.lit(list(BASE_RULES))).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        "host_rate",
        "host_rejected",
    )


def token_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents and return one row per piece, with its ids sliced from the packed sequence."""
    sequences = pack_documents(docs, bpe.Vocabulary.load(BYTE_VOCABULARY))
    id_bytes = bpe.ID_TYPE.itemsize
    ids = F.substring(
        "token_ids", F.col("offset") * id_bytes + 1, F.col("length") * id_bytes
    )
    return sequences.select("sequence_id", "token_ids", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        F.crc32(ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        ids.alias("token_ids"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 1,024-token sequences."""
    return token_pieces(read_table(spark, sf_dir, "documents")).drop("token_ids")


def language_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a language model trained on 90% of the documents."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = assign_fold(F.col("doc_id"), 10) == 0
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, then hash both the token ids and the decoded text."""
    vocabulary = bpe.Vocabulary.load(WORD_VOCABULARY)
    docs = read_table(spark, sf_dir, "documents")
    encoded = docs.select("doc_id", bpe.encode(F.col("text"), vocabulary).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )
