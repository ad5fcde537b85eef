"""An exact Jaccard similarity join using prefix filtering (Xiao, Wang, Lin and Yu, 2008).

With each set's items sorted by ascending frequency, two similar sets must share an item in their
prefixes. Only the prefixes are joined, so a frequent item generates no candidate pairs unless the
sets contain few other items. Identical sets are deduplicated to one representative before comparison.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    desc,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from cotejo.operators.groups import with_group_size
from cotejo.operators.joins import fan_out, lookup
from cotejo.operators.ordered import OrderedGroups
from cotejo.sources.scratch import materialize


def similar_sets(items: DataFrame, threshold: Fraction, min_size: int = 1) -> DataFrame:
    """Find all pairs of sets with Jaccard similarity of at least `threshold`, given (`set_id`, `item`) rows.

    Returns `id_a` < `id_b`, their distinct item counts `size_a` and `size_b`, and `similarity`.
    """
    items = materialize(items.distinct())
    sets = _with_representatives(items, min_size)
    representatives = sets.filter(col("set_id") == col("representative")).select(
        "set_id", "size"
    )
    shared = _shared_items(
        materialize(lookup(items, representatives, ["set_id"], "inner")), threshold
    )
    similar = _measured(_prefix_filter_candidates(shared, threshold), shared, threshold)

    identical = sets.filter(col("set_id") != col("representative")).select(
        col("representative").alias("small"),
        col("representative").alias("large"),
        lit(1.0).alias("similarity"),
    )
    return _expand_representative_pairs(
        materialize(similar.unionByName(identical.distinct())), sets
    )


def _meets_threshold(count: Column, threshold: Fraction, total: Column) -> Column:
    return count * threshold.denominator >= total * threshold.numerator


def _with_representatives(items: DataFrame, min_size: int) -> DataFrame:
    """Return each set's size and representative: the lowest set ID with the same items, by 192-bit digest."""
    digest = struct(*(bit_xor(xxhash64(lit(seed), "item")) for seed in range(3)))
    sets = items.groupBy("set_id").agg(
        F.count("*").alias("size"), digest.alias("digest")
    )
    sets = sets.filter(col("size") >= min_size)
    representatives = sets.groupBy("size", "digest").agg(
        F.min("set_id").alias("representative")
    )
    return materialize(lookup(sets, representatives, ["size", "digest"]).drop("digest"))


def _shared_items(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Return items that occur in multiple sets, keeping only sets with enough of them to reach `threshold`."""
    shared = materialize(
        with_group_size(items, ["item"], "frequency").filter(col("frequency") > 1)
    )
    counts = shared.groupBy("set_id", "size").count()
    eligible_sets = counts.filter(
        _meets_threshold(col("count"), threshold, col("size"))
    ).select("set_id")
    return materialize(lookup(shared, eligible_sets, ["set_id"], "left_semi"))


def _prefix_filter_candidates(shared: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs with overlapping prefixes. An item is in the prefix if enough items remain from it on (`left`)."""
    by_frequency = OrderedGroups(shared, ["set_id"], [desc("frequency"), "item"])
    remaining, size = col("left"), col("size")
    prefixes = materialize(
        by_frequency.row_number("left")
        .rows()
        .filter(_meets_threshold(remaining, threshold, size))
    )
    large = prefixes.select(
        "item", col("set_id").alias("large"), size.alias("large_size")
    )
    small = prefixes.filter(
        _meets_threshold(remaining, 2 * threshold / (1 + threshold), size)
    )
    small = small.select("item", col("set_id").alias("small"), size.alias("small_size"))
    return (
        fan_out(large, small, ["item"], "inner")
        .filter(array("small_size", "small") < array("large_size", "large"))
        .filter(_meets_threshold(col("small_size"), threshold, col("large_size")))
        .drop("item")
        .distinct()
    )


def _measured(
    candidates: DataFrame, shared: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compute the Jaccard similarity of each candidate pair and keep those that meet `threshold`."""
    small, large = (
        shared.select(col("set_id").alias(side), "item") for side in ("small", "large")
    )
    probes = fan_out(small, materialize(candidates), ["small"], "inner")
    intersection_counts = (
        lookup(probes, large, ["large", "item"], "left_semi")
        .groupBy(candidates.columns)
        .count()
    )
    union_size = col("small_size") + col("large_size") - col("count")
    similar = intersection_counts.filter(
        _meets_threshold(col("count"), threshold, union_size)
    )
    return similar.select(
        "small", "large", (col("count") / union_size).alias("similarity")
    )


def _expand_representative_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand pairs of representatives into pairs of the original sets."""
    for side in ("small", "large"):
        members = sets.select(
            col("representative").alias(side),
            struct("set_id", "size").alias(f"{side}_set"),
        )
        pairs = fan_out(pairs, members, [side], "inner")
    set_a = least("small_set", "large_set")
    set_b = greatest("small_set", "large_set")
    return pairs.filter(
        (col("small") != col("large")) | (col("small_set") < col("large_set"))
    ).select(
        set_a["set_id"].alias("id_a"),
        set_b["set_id"].alias("id_b"),
        set_a["size"].alias("size_a"),
        set_b["size"].alias("size_b"),
        "similarity",
    )
