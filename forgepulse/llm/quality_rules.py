"""Quality rules: classify lines as content or boilerplate, and flag documents by content share."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.chain_crf import ChainCrf
from forgepulse.llm.frames import labelled_sample, with_struct_fields
from forgepulse.llm.texts import (
    Spans,
    TextBuffer,
    combine_hashes,
    frequencies,
    group_sums,
    to_list_array,
    per_text,
    to_struct_array,
)

SYMBOLS = "#*$%&|<>"

# Legal notice and site navigation phrases, matched only in lines of up to MAX_NOTICE_WORDS words.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "licensed under",
    "privacy policy",
    "sign in",
    "skip to content",
    "subscribe to",
    "terms of use",
)
MAX_NOTICE_WORDS = 20

# Line features and their weights before training. Positive weights favour the content label.
PRIOR_WEIGHTS = {
    "constant": 3.0,
    "symbols_per_word": -7.0,
    "exclamations_per_word": -4.0,
    "capital_share": -4.0,
    "digit_share": -4.0,
    "echoed_word_share": -7.0,
    "ends_sentence": 1.0,
    "repeats_earlier_line": -7.0,
    "is_notice": -8.0,
}
PRIOR_MODEL = ChainCrf(
    np.array(list(PRIOR_WEIGHTS.values())), np.array([[0.0, -1.0], [-1.0, 0.0]])
)

_TRAINING_SEQUENCE_LENGTH = 16
_METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    content_chars long, content_lines array<boolean>"""


def judge_quality(
    docs: DataFrame,
    model: ChainCrf = PRIOR_MODEL,
    min_content_share: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add quality metrics for `text` and a `kept` flag to every row, without a shuffle.

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters in `SYMBOLS`).
    - `n_dup_lines`: lines that contain a word and duplicate an earlier line.
    - `n_repeat_words`: words covered by a word trigram that occurs more than once in the text.
    - `base_failed`: the text has too few words or too many repeated words.
    - `content_lines`: for each line, whether Viterbi decoding of `model` labels it as content.
      Lines without words are excluded from decoding and are never content.
    - `content_chars` and `content_share`: the count and share of word characters in content lines.
    - `kept`: the base rules pass and `content_share` is at least `min_content_share`.

    Null text is treated as empty: all counts and the share are zero, and `kept` is false. Each row
    is evaluated independently and in full, so duplicate rows get identical results. Existing
    columns with these names are overwritten. Lines and trigrams are compared by 64-bit hash.
    """
    with_metrics = with_struct_fields(
        docs,
        per_text(partial(_compute_quality_metrics, model), _METRICS_SCHEMA, "text"),
    )
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    content_share = F.zeroifnull(F.try_divide("content_chars", "word_chars"))
    passes_filters = ~base_failed & (content_share >= min_content_share)
    return with_metrics.withColumns(
        {
            "content_share": content_share,
            "base_failed": base_failed,
            "kept": passes_filters,
        }
    )


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 2_000,
    max_lines: int = 20_000,
) -> ChainCrf:
    """Train the line model on a sample of at most `max_documents` and `max_lines`.

    `labels` holds document-level `quality` labels, 1 or 0. A line is labelled as content if its
    document is high quality and it is neither a notice nor a duplicate. Sampled documents are
    concatenated in random order and split into sequences, so the model also sees transitions from
    content to boilerplate. Null labels are ignored. With no examples, the result is `PRIOR_MODEL`.
    """
    valid_labels = labels.select(
        "doc_id", (F.col("quality") > 0).alias("good")
    ).dropna()
    features = per_text(_extract_line_features, "array<array<double>>", "text")
    lines = (
        labelled_sample(docs, valid_labels, max_documents)
        .select("doc_id", "good", F.posexplode(features).alias("line", "features"))
        .orderBy(F.xxhash64("doc_id"), "line", "features", "good")
        .limit(max_lines)
        .collect()
    )
    lines = lines[: len(lines) - len(lines) % _TRAINING_SEQUENCE_LENGTH]
    shape = (-1, _TRAINING_SEQUENCE_LENGTH, len(PRIOR_WEIGHTS))
    feature_values = np.array([line.features for line in lines]).reshape(shape)
    features_by_name = dict(zip(PRIOR_WEIGHTS, np.moveaxis(feature_values, -1, 0)))
    is_high_quality = np.array([line.good for line in lines], bool).reshape(shape[:2])
    is_content = (
        is_high_quality
        & (features_by_name["is_notice"] == 0)
        & (features_by_name["repeats_earlier_line"] == 0)
    )
    return PRIOR_MODEL.refit(feature_values, is_content)


class _LineStats:
    """Per-line statistics for a batch of texts."""

    def __init__(self, texts: TextBuffer):
        self.texts = texts
        self.bounds = texts.line_bounds()
        self.words = texts.words()
        spans = Spans(self.bounds[:-1], self.bounds[1:])
        self.per_text = spans.counts(texts.bounds)
        self.word_hashes = texts.hashes(self.words)
        self.n_words = self.words.counts(self.bounds)
        self.worded = self.n_words > 0
        self.chars = self.count(texts.in_word() & (texts.bytes >> 6 != 0b10))
        self.symbols = self.count(texts.among(SYMBOLS))
        dedup_keys = combine_hashes(spans.owners(texts.bounds), texts.hashes(spans))
        self.repeated = self.worded.copy()
        self.repeated[np.unique(dedup_keys, return_index=True)[1]] = False

    def count(self, mask: np.ndarray) -> np.ndarray:
        return group_sums(mask, np.diff(self.bounds))

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per line that contains a word."""
        texts = self.texts
        n_words = np.maximum(self.n_words, 1)
        n_chars = np.maximum(self.chars, 1)
        repeats_recent_word = np.zeros(len(self.word_hashes), bool)
        for lag in (1, 2, 3):
            repeats_recent_word[lag:] |= (
                self.word_hashes[lag:] == self.word_hashes[:-lag]
            )
        last_byte_idx = np.append(0, self.words.ends - 1)[np.cumsum(self.n_words)]
        columns = {
            "constant": np.ones(len(n_words)),
            "symbols_per_word": np.minimum(self.symbols / n_words * 2, 1),
            "exclamations_per_word": np.minimum(
                self.count(texts.among("!")) / n_words, 1
            ),
            "capital_share": self.count(texts.within("A", "Z")) / n_chars,
            "digit_share": self.count(texts.within("0", "9")) / n_chars,
            "echoed_word_share": group_sums(repeats_recent_word, self.n_words)
            / n_words,
            "ends_sentence": texts.among('.?!"')[last_byte_idx],
            "repeats_earlier_line": self.repeated,
            "is_notice": self._notices(),
        }
        return np.column_stack([columns[name] for name in PRIOR_WEIGHTS])[self.worded]

    def _notices(self) -> np.ndarray:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.texts.bytes)]
        lines = pa.Array.from_buffers(pa.large_binary(), len(self.n_words), buffers)
        is_short = self.n_words <= MAX_NOTICE_WORDS
        matches = pc.match_substring_regex(
            lines.filter(is_short), rf"(?i)\b({'|'.join(BOILERPLATE_PHRASES)})\b"
        )
        is_notice = np.zeros(len(lines), bool)
        is_notice[is_short] = matches.to_numpy(zero_copy_only=False)
        return is_notice


def _compute_quality_metrics(model: ChainCrf, texts: TextBuffer) -> pa.StructArray:
    line_stats = _LineStats(texts)
    sum_per_text = partial(group_sums, sizes=line_stats.per_text)
    is_content = np.zeros(len(line_stats.worded), bool)
    is_content[line_stats.worded] = model.decode(
        line_stats.features(), sum_per_text(line_stats.worded)
    )
    n_words = sum_per_text(line_stats.n_words)
    return to_struct_array(
        n_words=n_words,
        word_chars=sum_per_text(line_stats.chars),
        n_symbols=sum_per_text(line_stats.symbols),
        n_dup_lines=sum_per_text(line_stats.repeated),
        n_repeat_words=_count_repeated_words(line_stats.word_hashes, n_words),
        content_chars=sum_per_text(line_stats.chars * is_content),
        content_lines=to_list_array(is_content, line_stats.per_text),
    )


def _count_repeated_words(
    word_hashes: np.ndarray, words_per_text: np.ndarray
) -> np.ndarray:
    text_ids = np.repeat(np.arange(len(words_per_text)), words_per_text)
    trigram_starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    trigram_hashes = combine_hashes(
        text_ids[:-2], word_hashes[:-2], word_hashes[1:-1], word_hashes[2:]
    )[trigram_starts]
    is_repeated = np.zeros(len(word_hashes), bool)
    is_repeated[
        trigram_starts[frequencies(trigram_hashes) > 1, None] + np.arange(3)
    ] = True
    return group_sums(is_repeated, words_per_text)


def _extract_line_features(texts: TextBuffer) -> pa.ListArray:
    line_stats = _LineStats(texts)
    features = line_stats.features()
    rows = to_list_array(features.ravel(), np.full(len(features), len(PRIOR_WEIGHTS)))
    return to_list_array(rows, group_sums(line_stats.worded, line_stats.per_text))
