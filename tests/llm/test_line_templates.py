"""Test the template tree against a brute-force reference implementation and handwritten cases."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from forgepulse.llm import queries
from forgepulse.llm.line_templates import TemplateTree, drop_recurring_lines
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
    words_of,
)


def mask_line(line):
    tokens = tuple(
        None if re.search("[0-9]", word) else word for word in words_of(line)
    )
    return tokens if any(tokens) else tuple(words_of(line))


def remove_recurring_lines_brute_force(texts, min_documents):
    """Remove lines whose template occurs in at least `min_documents` distinct texts."""
    lines = {mask_line(line) for text in texts if text for line in text.split("\n")} - {
        ()
    }
    counts = Counter(
        (len(line), line[:2], *field) for line in lines for field in enumerate(line)
    )
    templates = {}
    texts_by_template = defaultdict(set)
    for line in lines:
        token_counts = [
            counts[len(line), line[:2], pos, token] for pos, token in enumerate(line)
        ]
        support = sorted(token_counts)[
            -min(max(math.ceil(len(line) * 3 / 5), 4), len(line))
        ]
        line_template = tuple(
            token if 2 * count > support else ...
            for token, count in zip(line, token_counts)
        )
        templates[line] = (
            (len(line), line[:2]) if 2 * support > token_counts[0] else line_template
        )
    for text in filter(None, texts):
        for line in filter(words_of, text.split("\n")):
            texts_by_template[templates[mask_line(line)]].add(text)

    def should_keep(line):
        return len(texts_by_template[templates.get(mask_line(line))]) < min_documents

    return [text and "\n".join(filter(should_keep, text.split("\n"))) for text in texts]


def texts_by_id(df):
    return [text for _, text in rows(df, "doc_id", "text")]


def test_query_matches_brute_force_on_sample_data(spark, sample_data):
    texts = texts_by_id(queries.read_corpus_table(spark, sample_data, "documents"))
    cleaned_texts = texts_by_id(
        queries.texts_without_recurring_lines(spark, sample_data)
    )
    assert cleaned_texts == remove_recurring_lines_brute_force(texts, 10) != texts


def test_removes_templated_lines_and_preserves_prose(spark):
    bodies = [prose(i) for i in range(12)]
    texts = [
        f"Posted by {body.split()[3]} in {body.split()[4]} with no comments\n{body}\nPage {i} of 12"
        for i, body in enumerate(bodies)
    ]
    docs_df = make_documents_df(spark, texts)
    assert rows(drop_recurring_lines(docs_df), "doc_id", "text", "dropped_lines") == [
        (i, body, [0, 5]) for i, body in enumerate(bodies)
    ]
    assert texts_by_id(drop_recurring_lines(docs_df, keep_first=True)) == [
        texts[0],
        *bodies[1:],
    ]
    assert texts_by_id(drop_recurring_lines(docs_df, min_documents=13)) == texts


@pytest.mark.parametrize("leaf_tokens", [0, 400, 1 << 20])
def test_splitting_leaf_across_tasks_does_not_change_results(spark, leaf_tokens):
    rng = random.Random(0)

    def make_line():
        fields = rng.choices(
            ["x", "y", "7", *"abcdefghijklmnop"], [30, 9, 4] + [1] * 16, k=8
        )
        return " ".join(fields[: rng.randrange(9)])

    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(make_line() for _ in range(6)) for _ in range(300)),
    ]
    tree = TemplateTree(leaf_tokens=leaf_tokens)
    cleaned_df = drop_recurring_lines(make_documents_df(spark, texts), 4, tree=tree)
    assert texts_by_id(cleaned_df) == remove_recurring_lines_brute_force(texts, 4)


def test_handles_duplicates_long_texts_null_ids_and_conflicting_columns(spark):
    long_text = "Read more\n" * 150_000 + "end"
    texts = [prose(0)] * 3 + ["Read more", "Read more\n\nkept", long_text, None]
    docs_df = make_documents_df(spark, texts, ids=[1, 1, 2, 3, None, 4, 5])
    cleaned_df = drop_recurring_lines(
        with_conflicting_columns(docs_df, "dropped_lines", "version", "lines"), 3
    )
    assert texts_by_id(cleaned_df) == [prose(0)] * 3 + ["", "end", None, "\nkept"]
    assert set(rows(cleaned_df, "version", "lines")) == {("theirs", "theirs")}
