"""Helpers for building small synthetic test corpora."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "doc",
        "slot",
        "address",
        "n_bytes",
        "n_tokens",
        "start",
        "length",
        "ids",
        "words",
        "score",
        "kept",
        "trusted",
    ),
    *(
        "spans",
        "anchor",
        "owner",
        "kind",
        "size",
        "target",
        "position",
        "keep_id",
        "text_sha256",
        "fingerprint",
    ),
    *(
        "component_id",
        "rejected",
        "lang_pred",
        "count",
        "key_digest",
        "docs",
        "chosen",
        "odd.name",
    ),
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": ("ka", "to", "mi", "ru", "sa", "ne", "ko", "yu"),
    "bl": ("bl", "orf", "ump", "str", "ägg", "wol", "sch", "dre"),
    "ou": ("ou", "eau", "lé", "qui", "von", "ez", "ça", "ier"),
}


def generate_text(seed, n_words, language="ka"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_arrow_table(rows):
    """Build an Arrow table from (doc_id, text, lang, source) tuples; lang and source are optional."""
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def make_corpus_df(spark, rows):
    """Build a DataFrame from the rows, with extra columns to test for name collisions."""
    return spark.createDataFrame(_add_conflicting_columns(make_arrow_table(rows)))


def write_corpus(corpus_dir, rows, labels=()):
    pq.write_table(
        _add_conflicting_columns(make_arrow_table(rows)),
        Path(corpus_dir) / "documents.parquet",
    )
    labels_table = pa.Table.from_pylist(
        [dict(zip(LABELS_SCHEMA.names, row)) for row in labels], LABELS_SCHEMA
    )
    pq.write_table(labels_table, Path(corpus_dir) / "labels.parquet")
    return str(corpus_dir)


def read_rows(corpus_dir):
    table = pq.read_table(Path(corpus_dir) / "documents.parquet", columns=SCHEMA.names)
    return [tuple(row.values()) for row in table.to_pylist()]


def edge_case_rows():
    """Return rows covering nulls in every column, blank and very long texts, duplicate texts and rows, and extreme IDs."""
    passage = generate_text(0, 60)
    return [
        (-(2**63), generate_text(1, 80), "ka", "b"),
        (-5, None, None, None),
        (0, "", "ka", ""),
        (1, " \t\n\x0b\x0c\r", "bl", "a"),
        (2, passage, "ka", "a"),
        (3, passage, None, "B"),
        (4, passage.replace(" ", " \n"), "ka", None),
        (
            5,
            f"{generate_text(2, 30, 'bl')} {passage} {generate_text(3, 90, 'bl')}",
            "bl",
            "ä",
        ),
        (6, generate_text(4, 70_000, "ou"), "ou", "a"),
        (7, "x" * 20_000, None, "b"),
        (8, "one word \U0001f600 ΟΔΟΣ İ é \x00 <|endoftext|> they're", None, "b"),
        (9, "1234 !? 5678", "ka", "b"),
        *[(10, generate_text(5, 120, "bl"), "bl", "a")] * 2,
        (None, generate_text(6, 100, "ou"), "ou", "a"),
        (None, None, None, None),
        (2**63 - 1, generate_text(7, 55, "ou"), "ou", "\U0001f600"),
    ]


def _add_conflicting_columns(table):
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return table
