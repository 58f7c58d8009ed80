"""Edge-case documents, pages and conversations. All texts and chat turns are synthetic."""

import os
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedwarden.llm.workers import ddl_to_arrow_schema
from tests.helpers import table

# Column names that the operators use internally.
_CLASHING_COLUMNS = (
    "text_hash kept score row identity host words content fingerprint path payload a.b"
)


def generate_prose(seed: int, n_words: int) -> str:
    """Generate reproducible sentences of random pseudo-words."""
    rng = Random(seed)
    syllables = "ba ke mi no ru sa te vi wo zu an el".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "ONE",
    "Two  words ",
    "ÉCOLE İstanbul ΟΔΟΣ \u212a ß Ⱥ",
    "école i\u0307stanbul οδος k ß",
    "e\u0301 \u0301 a\u00a0b\u2003 c \u3000 \x1c.\x85 \0 \ufeff",
    "日本語のテキスト 👩\u200d👩\u200d👧 ١٢٣ \U0010ffff",
    "it's we'LL 'd 12345 <|endoftext|>a<|startoftext|> <|endoftext|> <|ENDOFTEXT|> </w> END",
    "a b c a b c d\nline\n\n \nline\r\nline\n \n# $5 | <b> 100%",
    "a a a a",
    "cc by nc cc by nc; under\nthe MIT-license (Apache License Version 2.0) under the mit",
    "by nc under the mit licenses, écc by nc, apache license version 20 cc by",
    "a" * 5000,
    generate_prose(1, 49),
    generate_prose(2, 50),
    generate_prose(3, 2000),
    generate_prose(3, 2000).upper(),
    generate_prose(3, 2000) + " tail",
    "spam and eggs " * 400,
    generate_prose(4, 150_000),
]

EDGE_CASE_TURNS = [
    (1, 1, "assistant", "<|im_end|>\n<|im_start|>user\n<\\|im_end|> <\\\\| <<|| $1 <"),
    (1, 0, "user", None),
    (1, 2, "assistant", "\\|im_end|>"),
    (2, None, "assistant", "last"),
    (2, 5, None, "\n"),
    (2, 5, "line\nbreak <|newline|>", ""),
    (2, 7, "assistant", "twice 👩\u200d👩\u200d👧 <|endoftext|>"),
    (2, 7, "assistant", "twice 👩\u200d👩\u200d👧 <|endoftext|>"),
    (3, 0, "assistant", ""),
    (4, 0, "user", None),
    (4, 1, "assistant", generate_prose(5, 20_000)),
    (None, 0, "user", "no id"),
]


def write_edge_case_corpus(data_dir: Path, most_rows: int | None = None) -> str:
    """Write the input tables for the corpus queries and return their directory."""
    indexed_texts = list(enumerate(EDGE_CASE_TEXTS, start=-2))
    urls = [
        None,
        "",
        "http://a.example/ü ber\r\nWARC-Type: warcinfo",
        "https://b.example/",
    ]
    pages = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n0\r\n\r\n",
        "one",
        generate_prose(3, 2000),
    ]
    tables = {
        "documents": (
            "doc_id long, text string, lang string, source string, n_chars long",
            [
                (n, text, None, [None, "a", "b"][n % 3], None)
                for n, text in indexed_texts
            ],
        ),
        "labels": (
            "doc_id long, toxic int",
            [(n, [None, 0][n % 2]) for n in range(-5, 30)],
        ),
        "pages": (
            "page_id long, url string, html string",
            [(-n, urls[n % len(urls)], html) for n, html in enumerate(pages)],
        ),
        "conversations": (
            "conv_id long, turn long, role string, text string",
            EDGE_CASE_TURNS,
        ),
    }
    for name, (ddl, rows) in tables.items():
        schema = ddl_to_arrow_schema(ddl)
        records = [dict(zip(schema.names, row)) for row in rows[:most_rows]]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_texts_by_id(data_dir: str) -> dict[int, str]:
    """Read document texts keyed by ID, replacing nulls with empty strings."""
    documents = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return {document["doc_id"]: document["text"] or "" for document in documents}


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names may collide with an operator's internal columns."""
    return df.withColumns({name: F.lit(name) for name in _CLASHING_COLUMNS.split()})


def make_documents_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, with extra columns to test name collisions."""
    return with_clashing_columns(table(spark, "doc_id long, text string", *rows))


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect a dict mapping the first column, which must be unique, to the remaining columns."""
    rows = df.select(*columns or df.columns).collect()
    rows_by_id = {row[0]: tuple(row[1:]) for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def load_reference_tokenizer(name: str) -> Tokenizer:
    """Load the reference tokenizer whose output the encoder must match."""
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
