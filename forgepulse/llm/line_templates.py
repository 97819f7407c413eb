"""Line deduplication with a fixed-depth template tree, as in log parsing (He et al., ICWS 2017).

Tokens containing a digit are masked. Each line is assigned to a *leaf* by its token count and
prefix tokens, and its remaining variable fields are generalised within that leaf. Log parsers do
this sequentially; this module uses per-position token frequencies over the leaf's distinct lines,
so templates are independent of line order and of how a large leaf is partitioned.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.frames import left_join_lookup, temp_column_name
from forgepulse.llm.texts import (
    Spans,
    TextBuffer,
    iter_block_slices,
    run_start_mask,
    combine_hashes,
    frequencies,
    group_sums,
    to_list_array,
    positions_in_groups,
    sequence_hashes,
    group_offsets,
)
from forgepulse.operators.skew import join_lookup
from forgepulse.sources.scratch import materialize

_MASK = np.uint64(0)
_OCCURRENCES_SCHEMA = (
    "doc_id long, version long, number long, leaf long, line long, length long"
)
_TOKENS_SCHEMA = "leaf long, line long, tokens array<int>"
_TEMPLATES_SCHEMA = "line long, template long"


class TemplateTree(NamedTuple):
    """Template tree settings. `depth` is the number of prefix tokens. A template retains at least
    a fraction `similarity` of a line's tokens, and at least two beyond the prefix. Leaves with more
    than `leaf_tokens` tokens are aggregated across tasks instead of in one, with the same result.
    """

    depth: int = 2
    similarity: float = 0.6
    leaf_tokens: int = 1 << 20


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = 10,
    keep_first: bool = False,
    tree: TemplateTree = TemplateTree(),
) -> DataFrame:
    """Remove lines from `text` whose template occurs in at least `min_documents` distinct texts.

    Adds `dropped_lines`, the 0-based numbers of the removed lines, replacing any column with that
    name. With `keep_first`, each template's lines are retained in the document with the smallest
    id, so that content shared by many near duplicates is not lost entirely.

    Identical texts count once and get identical results, so exact duplicates and repeated rows are
    left to document-level deduplication. Lines with no words are retained. All input rows are
    returned: null text stays null, and text with every line removed becomes empty. Rows with a null
    id are processed like any other.
    """
    occurrences = materialize(line_templates(docs, tree), "templates")
    template_docs = occurrences.groupBy("template", "version").agg(
        F.min("doc_id").alias("doc_id")
    )
    first_version = F.min(F.struct(F.isnull("doc_id"), "doc_id", "version"))["version"]
    doc_counts = template_docs.groupBy("template").agg(
        F.count("*").alias("texts"), first_version.alias("first")
    )
    dropped = join_lookup(
        occurrences, doc_counts.filter(F.col("texts") >= min_documents), ["template"]
    )
    if keep_first:
        dropped = dropped.filter("version != first")
    line_numbers = F.sort_array(F.collect_set(F.col("number").cast("int"))).alias(
        "dropped_lines"
    )
    dropped_by_doc = materialize(
        dropped.groupBy("doc_id", "version").agg(line_numbers), "dropped-lines"
    )

    lines_col = temp_column_name("lines")
    retained_numbers = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), "dropped_lines"
    )
    cleaned_text = F.array_join(
        F.transform(retained_numbers, lambda i: F.col(lines_col)[i]), "\n"
    )
    return (
        left_join_lookup(
            docs, dropped_by_doc, doc_id=F.col("doc_id"), version=F.xxhash64("text")
        )
        .withColumn(
            lines_col, F.when(F.isnotnull("dropped_lines"), F.split("text", "\n"))
        )
        .withColumn("text", F.coalesce(cleaned_text, "text"))
        .withColumn("dropped_lines", F.coalesce("dropped_lines", F.array()))
        .drop(lines_col)
    )


def line_templates(docs: DataFrame, tree: TemplateTree = TemplateTree()) -> DataFrame:
    """Return one row per line containing a word, with `doc_id`, `version` (a hash of the text),
    the line `number` and its `template` id."""
    texts = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text"
    )
    occurrences = texts.mapInArrow(
        lambda batches: _extract_line_occurrences(batches, tree), _OCCURRENCES_SCHEMA
    )
    occurrences = materialize(occurrences, "lines")
    distinct_lines = occurrences.select("leaf", "line", "length").distinct()
    leaf_sizes = distinct_lines.groupBy("leaf").agg(F.sum("length").alias("load"))
    skewed_leaves = materialize(
        leaf_sizes.filter(F.col("load") > tree.leaf_tokens).select("leaf"), "crowded"
    )

    lines = texts.select("text").mapInArrow(
        lambda batches: _distinct_lines(batches, tree), _TOKENS_SCHEMA
    )
    if skewed_leaves.isEmpty():
        templates = _parse_within_partitions(lines, tree)
    else:
        templates = _parse_within_partitions(
            lines.join(skewed_leaves, "leaf", "left_anti"), tree
        )
        templates = templates.union(
            _parse_across_partitions(
                lines.join(skewed_leaves, "leaf", "left_semi"), tree
            )
        )
    parsed = left_join_lookup(occurrences, templates, line=F.col("line"))
    template = F.coalesce("template", "line").alias("template")
    return parsed.select("doc_id", "version", "number", template)


def _parse_within_partitions(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_leaf(batches):
            lengths = batch["tokens"].value_lengths().to_numpy()
            leaf_ids = np.repeat(batch["leaf"].to_numpy(), lengths)
            token_keys = combine_hashes(
                leaf_ids,
                positions_in_groups(lengths),
                batch["tokens"].flatten().to_numpy(),
            )
            yield _extract_templates(batch, frequencies(token_keys), tree)

    ordered = lines.repartition("leaf").sortWithinPartitions("leaf", "line")
    return ordered.mapInArrow(parse_batches, _TEMPLATES_SCHEMA)


def _parse_across_partitions(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _extract_templates(batch, batch["counts"].flatten().to_numpy(), tree)

    lines = materialize(lines.dropDuplicates(["line"]), "crowded-lines")
    tokens = lines.select(
        "leaf", "line", F.posexplode("tokens").alias("place", "token")
    )
    join_keys = ["leaf", "place", "token"]
    sorted_tokens = F.sort_array(F.collect_list(F.struct("place", "token", "count")))
    token_counts = join_lookup(
        tokens, tokens.groupBy(*join_keys).count(), join_keys
    ).groupBy("leaf", "line")
    token_counts = token_counts.agg(
        sorted_tokens["token"].alias("tokens"), sorted_tokens["count"].alias("counts")
    )
    return token_counts.mapInArrow(parse_batches, _TEMPLATES_SCHEMA)


def _extract_templates(
    lines: pa.RecordBatch, counts: np.ndarray, tree: TemplateTree
) -> pa.RecordBatch:
    """Return template ids for lines that share enough tokens with other lines.

    A line's support is the highest frequency reached by the required number of its tokens. If the
    support exceeds half the leaf size, the line is assigned the leaf's main template. Otherwise,
    tokens with a frequency of at most half the support are masked as variable fields.
    """
    leaf_ids = lines["leaf"].to_numpy()
    line_ids = lines["line"].to_numpy()
    lengths = lines["tokens"].value_lengths().to_numpy()
    line_offsets = group_offsets(lengths)
    line_idx = np.repeat(np.arange(len(lines)), lengths)
    min_tokens = np.ceil(np.round(lengths * tree.similarity, 9)).astype(int)
    min_tokens = np.minimum(np.maximum(min_tokens, tree.depth + 2), lengths)
    sort_offsets = line_idx * (counts.max(initial=0) + 1)
    support = (sort_offsets - np.sort(sort_offsets - counts))[
        line_offsets + min_tokens - 1
    ]

    is_constant = 2 * counts > support[line_idx]
    pattern = np.where(
        is_constant, combine_hashes(lines["tokens"].flatten().to_numpy()), _MASK
    )
    pattern_ids = combine_hashes(leaf_ids, sequence_hashes(pattern, lengths)).view(
        np.int64
    )
    # All lines in a leaf share the same first token, so its count equals the leaf size.
    template_ids = np.where(2 * support > counts[line_offsets], leaf_ids, pattern_ids)
    return pa.record_batch(
        {"line": line_ids[support > 1], "template": template_ids[support > 1]}
    )


def _tokenise(
    texts: TextBuffer, tree: TemplateTree
) -> dict[str, np.ndarray | pa.Array]:
    if tree.depth < 1:
        raise ValueError("the tree must be at least one token deep")
    bounds, words = texts.line_bounds(), texts.words()
    lengths = words.counts(bounds)
    lines = Spans(bounds[:-1], bounds[1:])
    has_words = lengths > 0
    lengths = lengths[lengths > 0]
    is_numeric = np.zeros(len(words.starts), bool)
    is_numeric[
        np.searchsorted(words.ends, np.flatnonzero(texts.within("0", "9")), "right")
    ] = True
    # Skip masking when every token in a line is numeric: such a line is data, not a template.
    is_numeric &= np.repeat(group_sums(is_numeric, lengths) < lengths, lengths)
    tokens = np.where(is_numeric, _MASK, texts.hashes(words))
    prefix_tokens = tokens[positions_in_groups(lengths) < tree.depth]
    leaf_ids = combine_hashes(
        lengths, sequence_hashes(prefix_tokens, np.minimum(lengths, tree.depth))
    )
    return {
        "text": lines.owners(texts.bounds)[has_words],
        "number": positions_in_groups(lines.counts(texts.bounds))[has_words],
        "leaf": leaf_ids.view(np.int64),
        "line": sequence_hashes(tokens, lengths).view(np.int64),
        "length": lengths,
        "tokens": to_list_array(tokens.astype(np.int32), lengths),
    }


def _extract_line_occurrences(
    docs: Iterator[pa.RecordBatch], tree: TemplateTree
) -> Iterator[pa.RecordBatch]:
    for batch in docs:
        for block in iter_block_slices(batch["text"]):
            lines = _tokenise(TextBuffer(batch["text"][block]), tree)
            doc_columns = {
                name: batch[name][block].take(lines["text"])
                for name in ("doc_id", "version")
            }
            line_columns = {
                name: lines[name] for name in ("number", "leaf", "line", "length")
            }
            yield pa.record_batch(doc_columns | line_columns)


def _distinct_lines(
    docs: Iterator[pa.RecordBatch], tree: TemplateTree
) -> Iterator[pa.RecordBatch]:
    """Deduplicate lines within each batch to reduce the shuffle volume of frequent lines."""
    for batch in filter(len, docs):
        tokenised = (
            _tokenise(TextBuffer(batch["text"][block]), tree)
            for block in iter_block_slices(batch["text"])
        )
        lines = pa.concat_batches(map(pa.record_batch, tokenised)).select(
            ["leaf", "line", "tokens"]
        )
        yield lines.take(np.unique(lines["line"].to_numpy(), return_index=True)[1])


def _rebatch_by_leaf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate sorted lines and rebatch them so that no leaf spans multiple batches."""
    pending = []
    for batch in filter(len, batches):
        lines = pa.concat_batches([*pending, batch])
        lines = lines.filter(run_start_mask(lines["line"].to_numpy()))
        last_leaf_start = np.flatnonzero(run_start_mask(lines["leaf"].to_numpy()))[-1]
        pending = [lines[last_leaf_start:]]
        yield lines[:last_leaf_start]
    yield from pending
