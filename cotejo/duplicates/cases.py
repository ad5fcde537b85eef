"""Cluster direct and transitive duplicates into cases, so that each case is reviewed once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, isnotnull, lit, struct, when

from cotejo.functions.keys import composite_key
from cotejo.operators.components import connected_components, build_star_edges
from cotejo.operators.rules import required
from cotejo.plans.layout import BUSINESS_KEY, LINE_ID, PERIOD
from cotejo.plans.lines import typed_lines_of_active_loads
from cotejo.sources.scratch import materialize

BENEFICIARY_KEY = ("ben_tipo_id", "ben_id", "nov_tipo", *PERIOD)


def cluster_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Cluster numbered lines that share a business key or beneficiary key, excluding singletons."""
    match_keys = [
        when(~required(*key), composite_key(lit(i), *key))
        for i, key in enumerate((BUSINESS_KEY, BENEFICIARY_KEY))
    ]
    numbered_lines = lines.filter(isnotnull("linea"))
    node_keys = numbered_lines.select(
        struct(*LINE_ID).alias("node"), explode(array(match_keys)).alias("link")
    )
    components = connected_components(build_star_edges(materialize(node_keys.dropna())))
    return components.select(
        "node.*",
        col("component.load_id").alias("case_load_id"),
        col("component.linea").alias("case_linea"),
        col("size").alias("case_size"),
    )


def duplicate_case_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster lines in active loads that are linked by business key or by beneficiary, type and period.

    Each case is identified by its lowest line id.
    """
    return cluster_duplicate_lines(typed_lines_of_active_loads(spark, data_dir))
