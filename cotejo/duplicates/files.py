"""Detect files that were re-uploaded under the same or a different name."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, posexplode, struct, when

from cotejo.functions.keys import composite_key
from cotejo.functions.money import total
from cotejo.operators.joins import fan_out, prefilter
from cotejo.operators.ordered import OrderedGroups
from cotejo.operators.similar_sets import similar_sets
from cotejo.plans.layout import FIELD_COLUMNS, PERIOD, USER
from cotejo.plans.lines import parse_lines, typed_lines
from cotejo.plans.loads import is_roster_file
from cotejo.sources.scratch import materialize
from cotejo.sources.tables import scan_load_catalog, scan_staged_lines

LOAD_PAIR = ("load_id", "previous_load_id")
DIFF_ITEM = (USER, "nov_tipo", "nov_fec_ini_periodo")

CONTENT_ITEM = (USER, "nov_tipo", *PERIOD, "nov_valor_neto")
MIN_SIMILARITY = Fraction(4, 5)
MIN_ITEMS = 5


def find_resubmissions(loads: DataFrame) -> DataFrame:
    """Pair each adjustment load with the previous load, by `load_id`, that has the same file name."""
    file_loads = (
        loads.filter(~is_roster_file())
        .select("nombre_archivo", "load_id")
        .dropna()
        .distinct()
    )
    versions = OrderedGroups(file_loads, ["nombre_archivo"], ["load_id"]).previous(
        "previous_load_id", col("load_id")
    )
    return versions.rows().select(*LOAD_PAIR).dropna().distinct()


def diff_loads(staged: DataFrame, load_pairs: DataFrame) -> DataFrame:
    """Return the items that differ within each pair of loads, comparing their typed lines as multisets."""
    side = posexplode(array("previous_load_id", "load_id")).alias("is_newer", "load_id")
    sides = materialize(load_pairs.select(struct(*LOAD_PAIR).alias("pair"), side))
    lines = fan_out(
        parse_lines(prefilter(staged, sides, ["load_id"])),
        sides,
        ["load_id"],
        "inner",
        like=staged,
    )
    before, after = col("before"), col("after")
    change_kind = (
        when(F.sum(before) == 0, "added")
        .when(F.sum(after) == 0, "removed")
        .otherwise("changed")
    )
    return (
        lines.select("pair.*", *FIELD_COLUMNS, "is_newer")
        .groupBy(*LOAD_PAIR, *FIELD_COLUMNS)
        .agg(
            F.sum(1 - col("is_newer")).alias("before"), F.sum("is_newer").alias("after")
        )
        .groupBy(*LOAD_PAIR, *DIFF_ITEM)
        .agg(
            change_kind.alias("change_kind"),
            F.sum(before).alias("lines_before"),
            F.sum(after).alias("lines_after"),
            total((after - before) * col("nov_valor_neto")).alias("net_change"),
            bool_or(before != after).alias("differs"),
        )
        .filter("differs")
        .drop("differs")
    )


def find_similar_loads(
    lines: DataFrame, threshold: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Find pairs of loads whose distinct items have a Jaccard similarity of at least `threshold`."""
    items = lines.select(
        col("load_id").alias("set_id"), composite_key(*CONTENT_ITEM).alias("item")
    )
    pairs = similar_sets(items, threshold, MIN_ITEMS)
    return pairs.toDF("load_id_a", "load_id_b", "items_a", "items_b", "similarity")


def resubmission_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the items added, removed or changed in each file resubmitted under the same name.

    Lines are compared by their typed values per user, type and period start, so differences in line
    numbering or number formatting are ignored.
    """
    return diff_loads(
        scan_staged_lines(spark, data_dir),
        find_resubmissions(scan_load_catalog(spark, data_dir)),
    )


def near_duplicate_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all pairs of loads with a Jaccard similarity of at least 0.8, regardless of file name or sender.

    An item is a distinct user, type, period and net amount. Loads with fewer than five items are excluded.
    """
    return find_similar_loads(typed_lines(spark, data_dir))
