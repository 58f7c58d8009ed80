"""Detect licence notices with a positional inverted index, using only built-in expressions.

Each template is indexed by its anchors, the words that are rarest in the corpus, along with their
offsets in the template. Every anchor in a file votes for the template start position it implies.
Where several votes agree, the surrounding words are checked for the template's key phrases.

The index scales with the templates and is embedded in the query plan as a literal, so no text is
shuffled. The corpus is read once: a summary of each file, plus the text of files that could match,
is materialized to shared storage while the anchors are determined.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.columns import collection_literal
from feedwarden.llm.corpus import ascii_lower, select_doc_columns
from feedwarden.llm.license_templates import TEMPLATES, WORD_PATTERN, Template
from feedwarden.workspace import materialize

_ANCHORS_PER_TEMPLATE = 6
_POSTINGS_TYPE = "map<string, array<struct<template int, offset int>>>"
_ENTRIES_TYPE = """array<struct<label string, length int, slack int, votes int,
    phrases array<string>, terms array<struct<word string, weight double>>>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    min_coverage: float = 0.7,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_words`, `matches`, sorted `labels` and `score` per row.

    Each match has its `template` index, `label`, estimated `start` (a zero-based word position)
    and `coverage`, the IDF-weighted fraction of the template's words found there. All matches with
    at least `min_coverage` are returned, and `score` is the highest coverage, or 0 if none match.
    Null and empty texts have no words; duplicate rows get identical results. Texts are scanned in
    full, other columns are ignored, and empty input gives empty output.
    """
    words = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(WORD_PATTERN), 0)
    files = select_doc_columns(docs, id_col, text_col).withColumn("words", words)
    summaries = materialize(_summarize_files(files, templates))
    postings, entries = _build_inverted_index(
        templates, _compute_idf(summaries, templates)
    )
    entries = collection_literal(entries, _ENTRIES_TYPE)

    verified = F.transform(
        _find_candidates(F.col("votes"), entries),
        lambda c: _verify_candidate(c, entries),
    )
    matched = (
        summaries.withColumn("words", words)
        .withColumn("votes", _collect_votes(F.col("words"), postings))
        .withColumn(
            "found", F.filter(verified, lambda match: match["coverage"] >= min_coverage)
        )
        .withColumn("matches", _deduplicate_matches(F.col("found"), entries))
    )
    return matched.select(
        "doc_id",
        "text_hash",
        "n_words",
        "matches",
        F.array_sort(F.array_distinct("matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.coverage"), F.lit(0.0)).alias("score"),
    )


def _build_vocabulary(templates: Sequence[Template]) -> list[str]:
    return sorted({word for template in templates for word in template.words})


def _summarize_files(files: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Compute each file's `n_words` and the template words `present` in it.

    A match requires every word of a template's key phrases, so `text` is set to an empty string
    for files that cannot match any template.
    """
    vocabulary = collection_literal(_build_vocabulary(templates), "array<string>")
    required_words = [list(chain(*template.key_phrases)) for template in templates]
    can_match = F.exists(
        collection_literal(required_words, "array<array<string>>"),
        lambda required: F.forall(
            required, lambda word: F.array_contains("present", word)
        ),
    )
    with_stats = files.withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "present": F.array_intersect("words", vocabulary),
        }
    )
    text = F.when(can_match, F.col("text")).otherwise("")
    return with_stats.select(
        "doc_id", "text_hash", "n_words", "present", text.alias("text")
    )


def _compute_idf(
    summaries: DataFrame, templates: Sequence[Template]
) -> dict[str, float]:
    """Compute the inverse document frequency of each template word across all files."""
    vocabulary = _build_vocabulary(templates)
    # Append an empty-string sentinel to every file, so its count is the total number of files.
    doc_words = summaries.select(F.explode(F.array_append("present", "")).alias("word"))
    doc_freq = defaultdict(int, doc_words.groupBy("word").count().collect())
    return {
        word: math.log((doc_freq[""] + 2) / (doc_freq[word] + 1)) for word in vocabulary
    }


def _build_inverted_index(
    templates: Sequence[Template], idf: Mapping[str, float]
) -> tuple[dict, list[dict]]:
    """Build the anchor words' posting lists and each template's verification metadata."""
    postings, entries = defaultdict(list), []
    for template_index, template in enumerate(templates):
        words, phrases = template.words, template.key_phrases
        offsets_by_idf = sorted(
            range(len(words)), key=lambda offset: -idf[words[offset]]
        )
        anchors = offsets_by_idf[: min(max(len(words) // 2, 2), _ANCHORS_PER_TEMPLATE)]
        for offset in anchors:
            postings[words[offset]].append(
                {"template": template_index, "offset": offset}
            )
        total_idf = sum(idf[word] for word in set(words))
        entries.append(
            {
                "label": template.label,
                "length": len(words),
                "slack": 0 if phrases == [words] else len(words) // 3,
                "votes": min(len(anchors), 2),
                "phrases": [f" {' '.join(phrase)} " for phrase in phrases],
                "terms": [
                    {"word": word, "weight": idf[word] / total_idf}
                    for word in sorted(set(words))
                ],
            }
        )
    return postings, entries


def _collect_votes(words: Column, postings: Mapping[str, list]) -> Column:
    """Return sorted (`template`, `start`) votes, one per posting of each anchor in the file."""
    index = collection_literal(postings, _POSTINGS_TYPE)
    positions = F.transform(
        words, lambda word, pos: F.when(word.isin(list(postings)), pos)
    )

    def get_votes(pos: Column) -> Column:
        return F.transform(
            index[words[pos]],
            lambda posting: F.struct(
                posting["template"].alias("template"),
                (pos - posting["offset"]).alias("start"),
            ),
        )

    return F.sort_array(F.flatten(F.transform(F.array_compact(positions), get_votes)))


def _find_candidates(votes: Column, entries: Column) -> Column:
    """Intersect the postings to find the distinct (`template`, `start`) pairs with enough votes."""

    def starts_qualifying_run(vote: Column, i: Column) -> Column:
        last_index = i + entries[vote["template"]]["votes"] - 1
        return vote.eqNullSafe(F.get(votes, last_index)) & ~vote.eqNullSafe(
            F.get(votes, i - 1)
        )

    return F.filter(votes, starts_qualifying_run)


def _verify_candidate(candidate: Column, entries: Column) -> Column:
    """Build the match struct for a candidate, with null coverage if a key phrase is missing."""
    entry = entries[candidate["template"]]
    start = F.greatest(candidate["start"] - entry["slack"], F.lit(0))
    window = F.slice(
        "words",
        start + 1,
        candidate["start"] + entry["length"] + entry["slack"] - start,
    )
    passage = F.concat(F.lit(" "), F.array_join(window, " "), F.lit(" "))
    matched_terms = F.filter(
        entry["terms"], lambda term: F.array_contains(window, term["word"])
    )
    coverage = F.aggregate(
        matched_terms, F.lit(0.0), lambda acc, term: acc + term["weight"]
    )
    has_phrases = F.forall(entry["phrases"], lambda phrase: passage.contains(phrase))
    return F.struct(
        candidate["template"].alias("template"),
        entry["label"].alias("label"),
        F.greatest(candidate["start"], F.lit(0)).cast("long").alias("start"),
        F.when(has_phrases, F.round(coverage, 6)).alias("coverage"),
    )


def _deduplicate_matches(matches: Column, entries: Column) -> Column:
    """Keep only the first of several nearby matches for the same template.

    A notice with inserted words gets votes for several nearby start positions.
    """

    def is_first(match: Column, i: Column) -> Column:
        previous = F.get(matches, i - 1)
        is_near = (
            match["start"] - previous["start"] <= entries[match["template"]]["slack"]
        )
        return ~(match["template"].eqNullSafe(previous["template"]) & is_near)

    return F.filter(matches, is_first)
