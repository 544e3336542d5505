"""Small test corpora. All text is synthetic."""

import os
import random
import re
from pathlib import Path

import pyarrow as pa

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "words",
        "size",
        "count",
        "position",
        "_row",
        "value",
        "rate",
        "seed",
        "content",
        "place",
        "shingles",
        "label",
    ),
    *("removed", "line", "group", "col", "i", "m", "span", "carried_0", "a.b"),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "a a a a a a",
    "﻿naïve 😀 漢字 x  y\x85z \x00 \x1c",
    "it's   we'll 'tis don't\n\n\nend  ",
    "<|endoftext|> 12,345.6 -- $%& \n",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words=80):
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "sto",
        "ul",
        "ve",
        "dra",
        "pi",
        "ton",
        "é",
        "qua",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def documents(spark, rows, clashing=False):
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": (*source, "web")[0],
            "n_chars": len(text) if text else None,
        }
        for doc_id, text, *source in rows
    ]
    table = pa.Table.from_pylist(records, SCHEMA)
    for name in CONFLICTING_COLUMNS if clashing else ():
        table = table.append_column(name, pa.array([name] * len(records), pa.string()))
    return spark.createDataFrame(table)


def make_edge_case_rows():
    """Return rows covering edge-case texts, a very long text, a duplicate row, and nulls in every column."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_text(0, 60_000)),
        *[(21, generate_text(1))] * 2,
        (None, generate_text(2), None),
    ]


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, label int")


def assert_columns_preserved(rows):
    assert rows and all(
        row.asDict()[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)
