"""Bloom filter splits preserve all rows and produce no false negatives."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from forgepulse.operators import sieve
from tests.compare import sort_rows, rows

KEYS = ["name", "kind"]


@pytest.mark.parametrize(
    "condition, max_blocks, most",
    [("id % 10 = 0", 1000, 2400), ("id % 10 = 0", 1, 20_000), ("id < 0", 1000, 0)],
    ids=["roomy", "overfull", "empty"],
)
def test_bloom_filter_has_no_false_negatives_at_any_saturation(
    spark, condition, max_blocks, most
):
    name = F.nullifzero("id").cast("string")
    kind = F.nullifzero(F.col("id") % 3)
    source_df = spark.range(20_000).withColumns({"name": name, "kind": kind})
    lookup_df = source_df.filter(condition)
    with patch.object(sieve, "_MAX_BLOCKS", max_blocks):
        candidates, unmatched = map(
            rows, sieve.split_by_bloom_filter(source_df, lookup_df, KEYS)
        )

    assert sort_rows(candidates + unmatched) == rows(source_df)
    assert set(rows(lookup_df)) <= set(candidates) and len(candidates) <= most
