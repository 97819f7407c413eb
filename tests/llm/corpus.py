"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import duckdb

from tests.compare import assert_same_rows, rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "\n\n",
    "one",
    "Two WORDS",
    "a\u00a0b c\u2003d\x1ce\x85f",
    "ÀÉÎ İß 漢字 😀😀 e\u0301",
    "nul\x00inside \x00 \x00\x00",
    "line\r\nline\r\nline\n\nline\n",
    "x" * 5_000,
    "la " * 400,
    "### $$$ <b> a|b & 100% *",
]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, words=80, per_line=20):
    """Generate sentences of random words; different seeds produce no shared passages."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwé"
    tokens = ["".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(words)]
    lines = (
        " ".join(tokens[start : start + per_line])
        for start in range(0, words, per_line)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def make_documents_df(spark, texts, ids=None, sources=None):
    ids, sources = ids or range(len(texts)), sources or ["web"] * len(texts)
    records = [
        (i, text, None, s, len(text or "")) for i, text, s in zip(ids, texts, sources)
    ]
    return spark.createDataFrame(records, DOCUMENT_SCHEMA)


def with_conflicting_columns(df, *names):
    """Add a string column for each of `names` to simulate column name collisions in the input."""
    return df.selectExpr("*", *(f"'theirs' AS `{name}`" for name in names))


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def assert_matches_table_sql(df, data_dir, table, sql):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW {table} AS FROM read_parquet('{data_dir}/{table}.parquet')"
        )
        expected = conn.sql(sql)
        assert_same_rows(rows(df, *expected.columns), expected.fetchall())
