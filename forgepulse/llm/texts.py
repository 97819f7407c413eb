"""Array views of texts for vectorized processing of many documents within a task.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. A line ends at a line feed. Null texts are treated as empty.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Process texts in blocks of about this size so that the working arrays stay in the CPU cache.
BLOCK_BYTES = 1 << 18

# SplitMix64 constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Spans(NamedTuple):
    """Byte ranges of a `TextBuffer` in ascending order; ends are exclusive."""

    starts: np.ndarray
    ends: np.ndarray

    def counts(self, bounds: np.ndarray) -> np.ndarray:
        """Count the spans that start between each pair of adjacent `bounds`."""
        return np.diff(np.searchsorted(self.starts, bounds))

    def owners(self, bounds: np.ndarray) -> np.ndarray:
        """Return the index of the `bounds` interval in which each span starts."""
        return np.repeat(np.arange(len(bounds) - 1), self.counts(bounds))


class TextBuffer:
    """Texts in a single UTF-8 buffer. Text `i` starts at `bounds[i]` and is followed by a line feed."""

    def __init__(self, texts: pa.Array):
        empty, line_feed = (
            pa.scalar(value, pa.large_binary()) for value in (b"", b"\n")
        )
        binary_texts = texts.cast(pa.large_binary()).fill_null(empty)
        _, offsets, content = pc.binary_join_element_wise(
            binary_texts, empty, line_feed
        ).buffers()
        self.bounds = np.frombuffer(offsets, np.int64, len(texts) + 1)
        size = self.bounds[-1]
        padded = np.concatenate(
            [np.frombuffer(content, np.uint8, size), np.zeros(8, np.uint8)]
        )
        self.bytes = padded[:size]
        # Overlapping view of the eight bytes at each offset as a little-endian uint64.
        self.eights = np.ndarray(size, "<u8", padded, strides=(1,))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def within(self, first: str, last: str) -> np.ndarray:
        """Return a mask of the bytes in the ASCII range from `first` to `last`, inclusive."""
        return self.bytes - np.uint8(ord(first)) <= ord(last) - ord(first)

    def among(self, characters: str) -> np.ndarray:
        """Return a mask of the bytes that match any of the given ASCII characters."""
        return np.logical_or.reduce(
            [self.bytes == code for code in characters.encode()]
        )

    def in_word(self) -> np.ndarray:
        """Return a mask of the bytes that belong to a word."""
        return (self.bytes != ord(" ")) & ~self.within("\t", "\r")

    def lower_ascii(self) -> None:
        """Lowercase ASCII letters in place."""
        self.bytes |= self.within("A", "Z").view(np.uint8) << 5

    def words(self) -> Spans:
        """Return the spans of all words in the buffer."""
        return find_true_runs(self.in_word())

    def line_bounds(self) -> np.ndarray:
        """Return the start offset of every line, followed by the end offset of the buffer."""
        return np.concatenate([[0], np.flatnonzero(self.bytes == ord("\n")) + 1])

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of the bytes in each span."""
        lengths = spans.ends - spans.starts
        n_chunks = (lengths + 7) >> 3
        offsets = positions_in_groups(n_chunks) << 3
        excess_bytes = np.maximum(offsets + 8 - np.repeat(lengths, n_chunks), 0).view(
            np.uint64
        )
        values = self.eights[np.repeat(spans.starts, n_chunks) + offsets] << (
            excess_bytes << 3
        )
        return mix(sequence_hashes(mix(values), n_chunks) + lengths.view(np.uint64))


def per_text(
    kernel: Callable[[TextBuffer], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply `kernel` to one block of texts at a time, as an Arrow UDF returning `return_type`."""

    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(TextBuffer(texts[rows])) for rows in iter_block_slices(texts)]
        )

    return F.arrow_udf(apply_kernel, return_type)(text)


def word_count(text: Column | str) -> Column:
    """Count the words in a text."""
    return per_text(
        lambda texts: pa.array(texts.words().counts(texts.bounds)), "long", text
    )


def iter_block_slices(texts: pa.Array) -> Iterator[slice]:
    """Slice texts into consecutive blocks of about `BLOCK_BYTES`; longer texts are not split."""
    return slices_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, BLOCK_BYTES
    )


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total size, excluding their last item, is below `limit`."""
    starts = np.flatnonzero(run_start_mask(group_offsets(sizes) // limit)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def find_true_runs(mask: np.ndarray) -> Spans:
    """Find the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return Spans(edges[::2].copy(), edges[1::2].copy())


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def group_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous group (the exclusive prefix sum of `sizes`)."""
    return np.cumsum(sizes) - sizes


def positions_in_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each item's index within its group, e.g. 0 1 2 0 1 for sizes 3 and 2."""
    return np.arange(sizes.sum()) - np.repeat(group_offsets(sizes), sizes)


def group_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum each group of consecutive values, counting true as one."""
    sums = np.zeros(len(sizes), np.int64 if values.dtype == bool else values.dtype)
    sums[sizes > 0] = np.add.reduceat(
        values, group_offsets(sizes)[sizes > 0], dtype=sums.dtype
    )
    return sums


def frequencies(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times its value occurs in the array."""
    codes = pc.dictionary_encode(pa.array(values)).indices.to_numpy()
    return np.bincount(codes)[codes]


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.astype(np.uint64) + GOLDEN_GAMMA
    values = (values ^ (values >> 30)) * _SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Compute an element-wise, order-sensitive hash of several integer arrays."""
    hashes = mix(first)
    for values in others:
        hashes = mix(hashes ^ values.astype(np.uint64))
    return hashes


def sequence_hashes(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive hash of each group of consecutive hashes."""
    return group_sums(
        mix(hashes + positions_in_groups(sizes).view(np.uint64) * GOLDEN_GAMMA), sizes
    )


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Convert groups of consecutive values to an Arrow list column."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine named arrays into an Arrow struct column."""
    return pa.record_batch(fields).to_struct_array()
