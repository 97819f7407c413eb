"""Tiled self-join within groups, for pairwise searches whose groups are already pruned."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.operators.skew import repartition_for_fan_out, join_lookup

TILE_SIZE = 512


def match_within_groups(
    members: DataFrame,
    keys: Sequence[str],
    condition: Column,
    seekers: Column | None = None,
    sought: Column | None = None,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Self-join `members` on `keys` and return `keys`, `a` and `b` for pairs matching `condition`.

    `a` and `b` are structs of the non-key columns, and `condition` must exclude self-matches.
    The optional `seekers` and `sought` predicates filter the left (`a`) and right (`b`) sides
    before the join, so excluded pairs are never compared.

    Each side is hashed into tiles of about `tile_size` rows and the join is partitioned by tile
    pair, so no single task has to hold or compare all of a large group.
    """
    seekers, sought = (
        F.lit(True) if predicate is None else predicate
        for predicate in (seekers, sought)
    )
    member = F.struct(*[name for name in members.columns if name not in keys])
    group_sizes = members.groupBy(*keys).agg(
        F.count_if(seekers), F.count_if(sought), F.count("*")
    )
    group_sizes = group_sizes.toDF(*keys, "_a", "_b", "_all").filter(
        "_a > 0 AND _b > 0 AND _all > 1"
    )
    with_sizes = join_lookup(members, group_sizes, keys)

    def assign_tile(size_col: str) -> Column:
        return F.pmod(F.xxhash64(member), F.ceil(F.col(size_col) / tile_size))

    def explode_tiles(size_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.ceil(F.col(size_col) / tile_size) - 1))

    join_keys = [*keys, "_i", "_j"]
    left = with_sizes.filter(seekers).select(
        *keys, assign_tile("_a"), explode_tiles("_b"), member
    )
    right = with_sizes.filter(sought).select(
        *keys, explode_tiles("_a"), assign_tile("_b"), member
    )
    left = left.toDF(*join_keys, "a")
    right = right.toDF(*join_keys, "b")
    pairs = repartition_for_fan_out(left, join_keys).join(
        repartition_for_fan_out(right, join_keys), join_keys
    )
    return pairs.filter(condition).select(*keys, "a", "b")
