"""PII detection and redaction by anchor expansion."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.anchors import build_anchor_automaton, find_pii_matches
from forgepulse.llm.frames import with_struct_fields
from forgepulse.llm.texts import TextBuffer, per_text, to_struct_array

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_FINDINGS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long>>, redacted string"
)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Detect PII in `text` and add the matched `spans` and the `redacted` text.

    A single Aho-Corasick pass finds anchors: at-signs, digits, URL schemes and keywords such as
    "password". Each matcher in `anchors.PII_MATCHERS` expands its anchors and validates the match.
    Spans have a `kind`, a `start` and an exclusive `end` in code points, and are sorted by start,
    then kind. Matches of the same kind are leftmost and non-overlapping; substrings of a match that
    fails validation are not retried. Redaction replaces each group of overlapping spans with
    `[KIND]`.

    Null text has no spans and stays null. Each row is processed independently and in full, without
    a shuffle, so duplicate rows get identical results. Existing `spans` and `redacted` columns are
    overwritten.
    """
    findings = with_struct_fields(
        docs, per_text(_detect_and_redact_pii, _FINDINGS_SCHEMA, "text")
    )
    return findings.withColumn("redacted", F.coalesce("redacted", "text"))


def _detect_and_redact_pii(texts: TextBuffer) -> pa.StructArray:
    automaton = build_anchor_automaton()
    raw_bytes = texts.bytes.tobytes()
    lowercase_bytes = raw_bytes.lower()
    spans_per_text = []
    redacted = []
    for start, stop in zip(texts.bounds[:-1].tolist(), (texts.bounds[1:] - 1).tolist()):
        spans = find_pii_matches(
            automaton, lowercase_bytes[start:stop].decode(errors="replace")
        )
        spans_per_text.append(spans)
        # Return null for texts without PII to avoid sending them back to the JVM.
        text = raw_bytes[start:stop].decode(errors="replace") if spans else None
        redacted.append(text and _redact_spans(text, spans))
    return to_struct_array(
        spans=pa.array(spans_per_text, _SPANS_TYPE),
        redacted=pa.array(redacted, pa.string()),
    )


def _redact_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
