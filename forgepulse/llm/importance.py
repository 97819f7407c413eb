"""Data selection by importance resampling with hashed n-gram models (Xie et al., NeurIPS 2023)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.frames import (
    left_join_lookup,
    deterministic_uniform,
    with_global_rank,
)
from forgepulse.llm.texts import (
    Spans,
    TextBuffer,
    iter_block_slices,
    run_start_mask,
    combine_hashes,
    per_text,
)
from forgepulse.sources.scratch import materialize


def fit_log_ratios(
    raw_docs: DataFrame,
    target_docs: DataFrame,
    num_buckets: int = 1 << 16,
    smoothing: float = 20.0,
) -> np.ndarray:
    """Return the log ratio of target probability to raw probability for each hash bucket.

    Both models are bags of hashed unigrams and bigrams, counted over all input rows. Each bucket
    gets `smoothing` pseudocounts at the raw rate, so that a small target corpus has little effect
    on the ratios of rare n-grams. If either input has no words, all log ratios are zero.
    """
    raw_counts = _bucket_counts(raw_docs, num_buckets)
    target_counts = _bucket_counts(target_docs, num_buckets)
    if not raw_counts.any():
        return np.zeros(num_buckets)
    expected_counts = raw_counts * (target_counts.sum() / raw_counts.sum())
    ratios = (target_counts + smoothing) / (expected_counts + smoothing)
    return np.log(ratios / np.average(ratios, weights=raw_counts))


def resample(
    docs: DataFrame, log_ratios: np.ndarray, share: float, seed: int = 0
) -> DataFrame:
    """Sample a fraction `share` of the documents without replacement, using importance weights.

    Adds `log_weight` (the sum of `log_ratios` over the n-grams of `text`), `key` (the log weight
    plus Gumbel noise), `rank` (1-based, by descending key, then ascending id) and `kept` (whether
    the rank is within the rounded sample size), replacing any columns with these names. The noise
    is hash-based, so results are reproducible.

    All input rows are returned. Text that is null or has no words gets zero weight: its log weight
    and key are null, it ranks last, and it is never selected. Rows with the same id and text count
    as one document.
    """
    if not 0 <= share <= 1:
        raise ValueError("the share to keep must lie between 0 and 1")

    def compute_log_weights(texts: TextBuffer) -> pa.Array:
        text_idx, bucket_idx = _hashed_ngrams(texts, len(log_ratios))
        sums = np.bincount(text_idx, log_ratios[bucket_idx], len(texts)).astype(float)
        return pa.array(sums, mask=np.bincount(text_idx, minlength=len(texts)) == 0)

    text_hash = F.xxhash64("text")
    log_weight = per_text(compute_log_weights, "double", "text")
    weighted = docs.select(
        "doc_id", text_hash.alias("version"), log_weight.alias("log_weight")
    )
    gumbel = -F.log(-F.log(deterministic_uniform(seed, "doc_id", "version")))
    keyed = materialize(
        weighted.distinct().withColumn("key", F.col("log_weight") + gumbel), "keys"
    )
    is_selected = (F.col("rank") <= round(share * keyed.count())) & F.isnotnull("key")
    ranked = with_global_rank(keyed, [F.desc_nulls_last("key"), "doc_id", "version"])
    return left_join_lookup(
        docs,
        ranked.withColumn("kept", is_selected),
        doc_id=F.col("doc_id"),
        version=text_hash,
    )


def _bucket_counts(docs: DataFrame, num_buckets: int) -> np.ndarray:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in batches:
            for block in iter_block_slices(batch["text"]):
                np.add.at(
                    counts,
                    _hashed_ngrams(TextBuffer(batch["text"][block]), num_buckets)[1],
                    1,
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_ngrams, "bucket long, count long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["count"].to_numpy(), num_buckets
    )


def _hashed_ngrams(
    texts: TextBuffer, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram.

    A token is a case-sensitive run of letters and digits, or of ASCII punctuation. All bigrams of
    two identical tokens share one bucket, because repetition is the same signal for any token.
    """
    is_letter = texts.within("a", "z") | texts.within("A", "Z") | (texts.bytes >= 0x80)
    char_classes = texts.in_word().view(np.uint8) + (is_letter | texts.within("0", "9"))
    boundaries = np.flatnonzero(run_start_mask(char_classes))
    is_token = char_classes[boundaries[:-1]] > 0
    spans = Spans(boundaries[:-1][is_token], boundaries[1:][is_token])
    unigrams = texts.hashes(spans)
    text_idx = spans.owners(texts.bounds)
    bigrams = combine_hashes(unigrams[:-1], unigrams[1:]) * (
        unigrams[:-1] != unigrams[1:]
    )
    same_text = text_idx[:-1] == text_idx[1:]
    hashes = np.concatenate([unigrams, bigrams[same_text]])
    bucket_idx = ((hashes >> 32) * np.uint64(num_buckets) >> 32).view(np.int64)
    return np.concatenate([text_idx, text_idx[1:][same_text]]), bucket_idx
