"""Best-fit packing of documents into training sequences of several allowed lengths."""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm.texts import WORD_PATTERN, word_count
from forgepulse.operators.skew import repartition_for_fan_out, join_lookup
from forgepulse.sources.folders import Folder
from forgepulse.sources.scratch import materialize

# Cost in tokens of each allowed sequence length: fixed overhead + tokens + quadratic attention.
SEQUENCE_COSTS = {
    length: 64 + length + length**2 / 65_536 for length in (512, 1024, 2048, 4096)
}

_COPIES_PER_TASK = 100_000
_CHUNK_COLUMNS = ["doc_id", "version", "copy", "start", "n_tokens"]
_PLACEMENT_COLUMNS = ["sequence_id", "offset", "capacity", "sequence_tokens"]


def pack_sequences(
    docs: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    tokens: Column | None = None,
    shard_pieces: int = 4096,
) -> DataFrame:
    """Build a packing plan that assigns every token to a sequence, with one row per chunk.

    `costs` maps each allowed sequence length to its cost. `tokens` is the document length and
    defaults to the word count of `text`. Only documents over the maximum sequence length are split.
    Chunks are hash-partitioned into shards of about `shard_pieces` chunks, and each shard is packed
    with `pack_best_fit`.

    A chunk covers `n_tokens` tokens of `doc_id`, beginning at `start`. It is placed at `offset` in
    `sequence_id`, which has a `capacity` and holds `sequence_tokens` tokens. Rows with duplicate ids
    (including null) are all packed. They are distinguished by `version`, a hash of `text` if that
    column exists, and then by the zero-based `copy` index. A document with a zero or null length
    gets one empty chunk with no sequence. Ties are broken by chunk hash, so the result is
    deterministic. Other columns are ignored.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "at least one sequence length is needed, and all must be positive"
        )
    max_length = max(costs)
    length = F.greatest(
        word_count("text") if tokens is None else tokens, F.lit(0)
    ).cast("long")
    lengths = docs.select("doc_id", _document_version(docs), length.alias("length"))
    lengths = materialize(lengths.groupBy(*lengths.columns).count(), "lengths")
    n_chunks = lengths.agg(
        F.sum(F.ceil(F.col("length") / max_length) * F.col("count"))
    ).first()[0]
    n_shards = (n_chunks or 0) // shard_pieces + 1

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("n_tokens", "descending"), ("draw", "ascending")])
        bin_ids, *placements = pack_best_fit(shard["n_tokens"].to_pylist(), costs)
        sequence_id = bin_ids * n_shards + shard["shard"].to_numpy()
        return pa.table(
            [*shard.select(_CHUNK_COLUMNS).columns, sequence_id, *placements],
            _CHUNK_COLUMNS + _PLACEMENT_COLUMNS,
        )

    null_placement = {name: F.lit(None).cast("long") for name in _PLACEMENT_COLUMNS}
    empty_chunks = _split_into_chunks(
        lengths.filter("length = 0"), max_length
    ).withColumns(null_placement)
    packed_chunks = (
        _split_into_chunks(lengths.filter("length > 0"), max_length)
        .withColumn("draw", F.xxhash64(*_CHUNK_COLUMNS))
        .withColumn("shard", F.pmod("draw", F.lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(pack_shard, empty_chunks.schema.toNullable())
    )
    return packed_chunks.union(empty_chunks)


def assemble_sequences(
    docs: DataFrame, plan: DataFrame, tokens: Column | None = None
) -> DataFrame:
    """Build the sequences for a `plan` from `pack_sequences`. Each row has `sequence_id`,
    `capacity`, the unpadded `tokens`, and the `doc_ids` and `offsets` of its chunks.

    `tokens` is the document's token array and defaults to its words. Documents are chunked before
    the shuffle, so no shuffled row is longer than a sequence. The job fails if the plan contains a
    chunk that `docs` and `tokens` do not produce, e.g. if it was built with a different tokenizer.
    """
    tokens = (
        F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
        if tokens is None
        else tokens
    )
    plan = materialize(plan.filter("n_tokens > 0"), "places")
    max_length = plan.agg(F.max("n_tokens")).first()[0] or 1

    def slice_chunk(start: Column) -> Column:
        return F.struct(
            start.alias("start"),
            F.slice("tokens", start + 1, max_length).alias("tokens"),
        )

    exploded_chunks = F.inline_outer(
        F.transform(_chunk_offsets(F.size("tokens"), max_length), slice_chunk)
    )
    join_keys = ["doc_id", "version", "start"]
    tokenized_docs = docs.select(
        "doc_id", _document_version(docs), tokens.alias("tokens")
    )
    chunks = tokenized_docs.select("doc_id", "version", exploded_chunks).dropDuplicates(
        join_keys
    )
    mismatch_error = F.raise_error(
        F.format_string("the plan does not fit document %s", "doc_id")
    )
    validated_tokens = F.when(
        F.size("tokens") == F.col("n_tokens"), F.col("tokens")
    ).otherwise(mismatch_error)
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", validated_tokens.alias("tokens")))
    )
    return (
        join_lookup(plan, chunks, join_keys, "left")
        .groupBy("sequence_id", "capacity")
        .agg(
            F.flatten(sorted_chunks["tokens"]).alias("tokens"),
            sorted_chunks["doc_id"].alias("doc_ids"),
            sorted_chunks["offset"].alias("offsets"),
        )
    )


def token_ids(
    spark: SparkSession, tokenizer_path: str, text: Column | str = "text"
) -> Column:
    """Encode the full text as token ids using the `tokenizers` JSON file at `tokenizer_path`.

    Null text yields an empty array. Special token strings in the text are encoded as plain text,
    so a document cannot inject a document boundary.
    """
    tokenizer_json = Folder(spark, tokenizer_path).read_text("")

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        for batch in batches:
            texts = batch.fill_null("").to_pylist()
            encodings = (
                tokenizer.encode(doc_text, add_special_tokens=False)
                for doc_text in texts
            )
            yield pa.array(
                [np.int32(encoding.ids) for encoding in encodings], pa.list_(pa.int32())
            )

    return F.arrow_udf(encode, "array<int>")(text)


def pack_best_fit(
    sizes: list[int], costs: Mapping[int, float]
) -> tuple[np.ndarray, ...]:
    """Pack items into bins and return each item's bin, offset, bin capacity and bin load.

    `sizes` must be in descending order. Each item goes into the open bin with the tightest fit. If
    none has room, a new bin is opened with the capacity that has the lowest cost per usable token,
    given the tokens left to pack. Finally, each bin is downsized to the cheapest capacity that
    holds its contents.
    """

    def choose_capacity(min_capacity: int, available_tokens: int) -> int:
        candidates = (
            capacity for capacity in sorted(costs) if capacity >= min_capacity
        )
        return min(
            candidates,
            key=lambda capacity: costs[capacity] / min(capacity, available_tokens),
        )

    open_bins = []
    loads = []
    bin_ids = []
    offsets = []
    remaining_tokens = sum(sizes)
    for size in sizes:
        best_fit_idx = bisect_left(open_bins, (size,))
        if best_fit_idx < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_idx)
        else:
            free_space = choose_capacity(size, remaining_tokens)
            bin_id = len(loads)
            loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        remaining_tokens -= size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    capacities = np.array([choose_capacity(load, load) for load in loads])
    return (
        np.array(bin_ids),
        np.array(offsets),
        capacities[bin_ids],
        np.array(loads)[bin_ids],
    )


def _document_version(docs: DataFrame) -> Column:
    return F.xxhash64("text" if "text" in docs.columns else "doc_id").alias("version")


def _chunk_offsets(length: Column, max_length: int) -> Column:
    return F.sequence(F.lit(0), F.greatest(length - 1, F.lit(0)), F.lit(max_length))


def _split_into_chunks(lengths: DataFrame, max_length: int) -> DataFrame:
    last_copy = F.col("count") - 1
    batch_start = F.col("first")
    batch_starts = F.sequence(F.lit(0), last_copy, F.lit(_COPIES_PER_TASK))
    copy_ids = F.sequence(
        batch_start, F.least(batch_start + _COPIES_PER_TASK - 1, last_copy)
    )
    copy_batches = lengths.withColumn("first", F.explode(batch_starts))
    return (
        repartition_for_fan_out(copy_batches, ["doc_id", "version", "length", "first"])
        .withColumn("copy", F.explode(copy_ids))
        .withColumn("start", F.explode(_chunk_offsets(F.col("length"), max_length)))
        .withColumn(
            "n_tokens", F.least(F.col("length") - F.col("start"), F.lit(max_length))
        )
        .select(*_CHUNK_COLUMNS)
    )
