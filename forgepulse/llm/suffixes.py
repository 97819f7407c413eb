"""Executor-side steps of the suffix sort in `repeats`.

A suffix's *signature* is its minimizer hash: the minimum n-gram hash in its first `window` bytes.
Suffixes with identical windows therefore have the same signature. Adjacent suffixes usually share it
too and are shuffled together as a *segment*: `count` suffixes from byte `start` of `doc_id`, with only
the `text` that their windows cover. `anchor` is the minimizer's byte offset in the segment, and
`periodic` indicates that it occurs again. A segment with empty text is a known duplicate.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forgepulse.llm.texts import (
    GOLDEN_GAMMA,
    TextBuffer,
    iter_block_slices,
    run_start_mask,
    combine_hashes,
    mix,
    positions_in_groups,
    find_true_runs,
    slices_by_size,
)

_POSITION_MASK = np.uint64(0xFFFFFFFF)
_SUFFIXES_PER_SORT = 1 << 16
_COALESCE_TARGET_BYTES = 16 << 20

Batches = Iterable[pa.RecordBatch]


class SuffixPartitioner(NamedTuple):
    """Partitions suffixes into `2**bits` buckets by signature, using n-grams of `gram` bytes.

    Segments are shuffled as compressed payloads (the `parcel` column), each for a single bucket.
    `crowded` flags the skewed buckets.
    """

    window: int
    gram: int
    bits: int
    crowded: np.ndarray

    def loads(self, chunks: Batches) -> Batches:
        """Compute how many bytes the text chunks would send to each bucket."""
        for table in _coalesce_tables(
            split_into_segments(chunks, self.window, self.gram)
        ):
            sizes = table["count"].to_numpy().astype(np.int64) + self.window - 1
            loads = pa.table({"bucket": _leading_bits(table, self.bits), "load": sizes})
            totals = loads.group_by("bucket", use_threads=False).aggregate(
                [("load", "sum")]
            )
            yield from totals.rename_columns({"load_sum": "load"}).to_batches()

    def deal(self, bucket_range: range, bits: int, chunks: Batches) -> Batches:
        """Serialize the non-skewed buckets in `bucket_range`, keyed by leading signature `bits`."""
        bucket_mask = ~self.crowded
        bucket_mask[: bucket_range.start] = bucket_mask[bucket_range.stop :] = False
        return _serialize_by_bucket(self._select(chunks, bucket_mask), bits)

    def deal_finer(self, bits: int, payloads: Batches) -> Batches:
        """Repartition payloads using more of the signature's leading bits."""
        return _serialize_by_bucket(self._open(payloads), bits)

    def set_aside(self, chunks: Batches) -> Batches:
        """Yield the segments that belong to skewed buckets."""
        for table in _coalesce_tables(self._select(chunks, self.crowded)):
            yield from fold_copies(table).select(
                ["doc_id", "start", "count", "text"]
            ).to_batches()

    def sort(self, payloads: pa.Table) -> pa.Table:
        """Run `find_duplicate_suffixes` over all payloads of one bucket."""
        return find_duplicate_suffixes(
            pa.concat_tables(self._open(payloads.to_batches())), self.window
        )

    def _select(self, chunks: Batches, bucket_mask: np.ndarray) -> Iterator[pa.Table]:
        for table in split_into_segments(chunks, self.window, self.gram):
            yield table.filter(bucket_mask[_leading_bits(table, self.bits)])

    def _open(self, payloads: Batches) -> Iterator[pa.Table]:
        for batch in payloads:
            yield from (
                deserialize_segments(payload.as_py(), self.gram)
                for payload in batch["parcel"]
            )


def _serialize_by_bucket(tables: Iterable[pa.Table], bits: int) -> Batches:
    for table in map(fold_copies, _coalesce_tables(tables)):
        table = table.take(np.argsort(_leading_bits(table, bits), kind="stable"))
        buckets = _leading_bits(table, bits)
        starts = np.flatnonzero(run_start_mask(buckets)).tolist()
        payloads = [
            serialize_segments(table[a:b])
            for a, b in zip(starts, [*starts[1:], len(table)])
        ]
        yield pa.record_batch({"bucket": buckets[starts], "parcel": payloads})


def _leading_bits(table: pa.Table, bits: int) -> np.ndarray:
    return (table["signature"].to_numpy() >> 64 - bits).view(np.int64)


def _coalesce_tables(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    buffered, buffered_bytes = [], 0
    for table in filter(len, tables):
        buffered.append(table)
        buffered_bytes += table.get_total_buffer_size()
        if buffered_bytes >= _COALESCE_TARGET_BYTES:
            yield pa.concat_tables(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_tables(buffered)


def split_into_segments(
    chunks: Batches, window: int, gram_size: int
) -> Iterator[pa.Table]:
    """Split text chunks (`doc_id`, `start`, `text`) into segments, each with its `signature`."""
    for batch in chunks:
        for rows in iter_block_slices(batch["text"]):
            yield _build_segment_table(batch[rows], window, gram_size)


def _build_segment_table(
    chunks: pa.RecordBatch, window: int, gram_size: int
) -> pa.Table:
    texts = TextBuffer(chunks["text"])
    uint64s = texts.eights.copy()
    n_grams = len(texts.bytes) - gram_size + 1
    hashes = _gram_hashes(lambda offset: uint64s[offset : offset + n_grams], gram_size)
    keys = hashes & ~_POSITION_MASK | np.arange(n_grams, dtype=np.uint64)
    anchors = (_sliding_min(keys, window - gram_size + 1) & _POSITION_MASK).view(
        np.int64
    )
    minimizers = hashes[anchors]

    stops = texts.bounds[1:] - window
    is_boundary = run_start_mask(minimizers)
    is_boundary[texts.bounds[:-1]] = is_boundary[stops] = True
    bounds = np.flatnonzero(is_boundary)
    chunk_idx = np.searchsorted(texts.bounds, bounds[:-1], "right") - 1
    in_chunk = bounds[:-1] < stops[chunk_idx]
    starts = bounds[:-1][in_chunk]
    ends = bounds[1:][in_chunk]
    chunk_idx = chunk_idx[in_chunk]

    content = texts.bytes.tobytes()
    byte_ranges = zip(starts.tolist(), (ends + window - 1).tolist())
    doc_offsets = (
        chunks["start"].to_numpy()[chunk_idx] + starts - texts.bounds[chunk_idx]
    )
    columns = {
        "doc_id": chunks["doc_id"].to_numpy()[chunk_idx],
        "start": doc_offsets.astype(np.int32),
        "count": (ends - starts).astype(np.int32),
        "anchor": (anchors[starts] - starts).astype(np.min_scalar_type(window)),
        "periodic": anchors[starts] != anchors[ends - 1],
        "text": pa.array(
            [content[start:end] for start, end in byte_ranges], pa.binary()
        ),
        "signature": mix(minimizers[starts]),
    }
    return pa.table(columns)


def _gram_hashes(read_uint64s, gram_size: int) -> np.ndarray:
    hashes = np.uint64(gram_size)
    for offset in range(0, gram_size, 8):
        uint64s = read_uint64s(offset)
        shift = 8 * max(offset + 8 - gram_size, 0)
        hashes = (
            hashes ^ (uint64s << shift >> shift if shift else uint64s)
        ) * GOLDEN_GAMMA
        hashes ^= hashes >> 32
    return hashes


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def fold_copies(table: pa.Table) -> pa.Table:
    """Keep duplicate text only in its earliest segment, so a frequent passage is shuffled once."""
    codes = pc.dictionary_encode(table["text"]).chunks
    codes = np.concatenate([chunk.indices.to_numpy() for chunk in codes])
    doc_ids = table["doc_id"].to_numpy()
    starts = table["start"].to_numpy()
    order = np.lexsort((starts, doc_ids, codes))
    earliest, distinct = np.zeros((2, len(order)), bool)
    earliest[order] = run_start_mask(codes[order])
    distinct[order] = (
        earliest[order] | run_start_mask(doc_ids[order]) | run_start_mask(starts[order])
    )
    texts = pc.if_else(earliest, table["text"], b"")
    signatures = np.where(
        earliest, table["signature"].to_numpy(), combine_hashes(doc_ids, starts)
    )
    table = table.drop_columns(["text", "signature"]).append_column("text", texts)
    table = table.append_column("signature", pa.array(signatures))
    return table if distinct.all() else table.filter(distinct)


def serialize_segments(table: pa.Table) -> bytes:
    """Serialize segments to a compressed payload.

    Signatures do not compress, so they are omitted and recomputed by `deserialize_segments`.
    """
    table = table.drop_columns("signature")
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as stream:
        stream.write_table(table)
    ipc_buffer = sink.getvalue()
    return ipc_buffer.size.to_bytes(8, "big") + pa.Codec("zstd", 2).compress(
        ipc_buffer, asbytes=True
    )


def deserialize_segments(payload: bytes, gram_size: int) -> pa.Table:
    """Deserialize segments from a compressed payload and recompute their signatures."""
    ipc_buffer = pa.decompress(payload[8:], int.from_bytes(payload[:8], "big"), "zstd")
    table = pa.ipc.open_stream(ipc_buffer).read_all()
    texts = TextBuffer(table["text"].combine_chunks())
    has_text = np.diff(texts.bounds) > 1
    anchors = (texts.bounds[:-1] + table["anchor"].to_numpy())[has_text]
    signatures = combine_hashes(table["doc_id"].to_numpy(), table["start"].to_numpy())
    signatures[has_text] = mix(
        _gram_hashes(lambda offset: texts.eights[anchors + offset], gram_size)
    )
    return table.append_column("signature", pa.array(signatures))


def find_duplicate_suffixes(table: pa.Table, window: int) -> pa.Table:
    """Return the runs (`doc_id`, `start`, `count`) of suffixes whose window also occurs earlier."""
    is_known_duplicate = pc.equal(pc.binary_length(table["text"]), 0)
    known_duplicates = table.select(["doc_id", "start", "count"]).filter(
        is_known_duplicate
    )
    sort_keys = [(name, "ascending") for name in ("signature", "doc_id", "start")]
    table = table.filter(pc.invert(is_known_duplicate)).sort_by(sort_keys)
    texts = TextBuffer(table["text"].combine_chunks())
    doc_ids, starts, counts = (
        table[name].to_numpy() for name in known_duplicates.column_names
    )

    # The signature is the most significant radix digit. Each suffix of a non-periodic segment has
    # its minimizer at a different offset, so such a segment can be skipped if its signature is unique.
    group_ids = np.cumsum(run_start_mask(table["signature"].to_numpy())) - 1
    group_sizes = np.bincount(group_ids)
    counts = counts * ((group_sizes[group_ids] > 1) | table["periodic"].to_numpy())
    group_bounds = np.append(0, np.cumsum(group_sizes))

    is_duplicate = np.zeros(len(texts.bytes), bool)
    for groups in slices_by_size(np.bincount(group_ids, counts), _SUFFIXES_PER_SORT):
        rows = slice(group_bounds[groups.start], group_bounds[groups.stop])
        offsets = np.repeat(texts.bounds[rows], counts[rows]) + positions_in_groups(
            counts[rows]
        )
        tie_groups = np.repeat(group_ids[rows] - groups.start, counts[rows]).view(
            np.uint64
        )
        offsets, tie_groups = find_radix_sort_ties(texts, offsets, tie_groups, window)
        row_idx = np.searchsorted(texts.bounds[rows], offsets, "right") - 1 + rows.start
        doc_id = doc_ids[row_idx]
        start = starts[row_idx] + offsets - texts.bounds[row_idx]
        first_idx = np.flatnonzero(run_start_mask(tie_groups))[
            tie_groups.view(np.int64) - 1
        ]
        is_duplicate[
            offsets[(doc_id != doc_id[first_idx]) | (start != start[first_idx])]
        ] = True

    run_starts, run_ends = find_true_runs(is_duplicate)
    row_idx = np.searchsorted(texts.bounds, run_starts, "right") - 1
    columns = [
        doc_ids[row_idx],
        starts[row_idx] + run_starts - texts.bounds[row_idx],
        run_ends - run_starts,
    ]
    return pa.concat_tables(
        [known_duplicates, pa.table(columns, schema=known_duplicates.schema)]
    )


def find_radix_sort_ties(
    texts: TextBuffer, offsets: np.ndarray, group_ids: np.ndarray, max_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Radix sort the suffixes at `offsets` within each group by their first `max_depth` bytes.

    `group_ids` must be ascending. Each pass sorts the groups by their next digit, most significant
    first, splits them where it differs and drops singleton groups. A digit is as many bytes as fit
    alongside the group id in 64 bits. Returns the offsets of the suffixes that are still tied, in
    input order within each group, and their group ids, numbered from 1.
    """
    depth = 0
    while depth < max_depth and len(offsets):
        width = min((63 - int(group_ids[-1]).bit_length()) // 8, max_depth - depth)
        digits = texts.eights[depth:][offsets].byteswap(inplace=True) >> 64 - 8 * width
        keys = group_ids << 8 * width | digits
        order = np.argsort(keys, kind="stable")
        keys, offsets = keys[order], offsets[order]
        is_group_start = run_start_mask(keys)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        offsets = offsets[is_tied]
        group_ids = np.cumsum(is_group_start[is_tied], dtype=np.uint64)
        depth += width
    return offsets, group_ids
