"""Tests for the license scan, using a brute-force phrase search and synthetic notices."""

import math
import re

from feedwarden.llm.license_templates import TEMPLATES, WORD_PATTERN, Template
from feedwarden.llm.licenses import scan_licenses
from feedwarden.llm.queries import license_notices
from tests.helpers import physical_plan, collect_rows
from tests.llm.odd_corpus import (
    collect_by_id,
    make_documents_df,
    generate_prose,
    read_texts_by_id,
)

BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def reference_license_matches(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )
    matches = {
        start: label
        for phrase, label in BASE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    }
    offset_range = min(matches, default=None), max(matches, default=None)
    return (
        len(words),
        len(matches),
        *offset_range,
        ",".join(sorted({*matches.values()})),
    )


def test_index_finds_every_occurrence_of_base_phrases(spark, corpus):
    actual = collect_by_id(license_notices(spark, corpus))
    expected = {
        doc_id: reference_license_matches(text)
        for doc_id, text in read_texts_by_id(corpus).items()
    }
    assert {doc_id: row[:5] for doc_id, row in actual.items()} == expected
    for *_, base_labels, labels, score in actual.values():
        assert {*base_labels.split(",")} <= {"", *labels.split(",")}
        assert 0.7 <= score <= 1 if labels else score == 0


def test_every_template_matches_its_own_passage(spark):
    rows = [
        (n, f"{generate_prose(n, 7)} {t.passage} {generate_prose(n, 9)}")
        for n, t in enumerate(TEMPLATES)
    ]
    actual = collect_by_id(
        scan_licenses(make_documents_df(spark, *rows)), "doc_id", "matches"
    )
    for n, template in enumerate(TEMPLATES):
        assert (n, template.label, 7, 1.0) in actual[n][0]


def test_fuzzy_match_requires_exact_key_phrases(spark):
    notice = """under the terms of the GNU General Public License as it was published by the Free
        Software Foundation, Inc., either version {} of the License"""
    scrambled = "License. GNU. Public. General. Version. 3. Foundation. Software. Free. Published."
    texts = [
        notice.format(3),
        notice.format(2),
        notice.format("seven"),
        scrambled,
        None,
        None,
    ]
    actual_df = scan_licenses(
        make_documents_df(spark, *((None, text) for text in texts))
    )
    assert collect_rows(actual_df, "matches.label") == [
        ["gpl-3"],
        ["gpl-2"],
        [],
        [],
        [],
        [],
    ]


def test_scan_tokenises_once_without_python_or_a_shuffle(spark, odd_corpus):
    plan = physical_plan(license_notices(spark, odd_corpus))
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count("regexp_extract_all") == 1


def test_word_pattern_covers_all_separators_without_ranges(spark):
    assert "-" not in WORD_PATTERN
    chars = [*map(chr, range(300)), "\u212a", "\u3000", "\U0010ffff"]
    texts = dict(enumerate([*(f"CC{char}by{char}nc" for char in chars), "", None]))
    actual = collect_by_id(
        scan_licenses(make_documents_df(spark, *texts.items())),
        "doc_id",
        "n_words",
        "matches",
    )
    assert {n: (n_words, len(matches)) for n, (n_words, matches) in actual.items()} == {
        n: reference_license_matches(text or "")[:2] for n, text in texts.items()
    }


def test_corpus_is_not_rescanned_after_word_count(spark, odd_corpus):
    assert "FileScan" not in physical_plan(license_notices(spark, odd_corpus))


def test_non_matching_documents_contribute_to_idf_weights(spark):
    # The notice and its template are synthetic.
    template = Template("own", "{{für alle}} gratis")
    notice = (1, "Frei Für ALLE")
    rows = [
        notice,
        notice,
        (1, "FÜR alle gratis"),
        (None, "gratis gratis"),
        (2, None),
        (3, ""),
    ]
    actual_df = scan_licenses(
        make_documents_df(spark, *rows, (4, "gratis")), [template], min_coverage=0.5
    )

    idf_two_docs = math.log(9 / 3)
    idf_three_docs = math.log(9 / 4)
    matched = (
        1,
        3,
        [1],
        round((idf_two_docs + idf_three_docs) / (idf_two_docs + 2 * idf_three_docs), 6),
    )
    unmatched = [(*row, [], 0.0) for row in ((1, 3), (None, 2), (2, 0), (3, 0), (4, 1))]
    assert collect_rows(actual_df, "doc_id", "n_words", "matches.start", "score") == [
        matched,
        matched,
        *unmatched,
    ]
