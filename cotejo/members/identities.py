"""Entity resolution for members with mistyped documents or multiple user codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, isnotnull, lit

from cotejo.functions.keys import composite_key
from cotejo.operators.components import connected_components, build_star_edges
from cotejo.operators.edits import one_edit_pairs
from cotejo.operators.joins import lookup
from cotejo.plans.layout import USER
from cotejo.plans.lines import typed_lines
from cotejo.plans.members import LINE_DOCUMENT, UPDATE_DOCUMENT, MemberSources
from cotejo.plans.roster import ROSTER_DOCUMENT
from cotejo.sources.scratch import materialize, materialize_with_ids


def find_mistyped_documents(lines: DataFrame, roster: DataFrame) -> DataFrame:
    """Pair each distinct unmatched document number with the roster numbers one edit away, across all users."""
    billed = materialize(
        lines.filter(isnotnull("ben_id")).groupBy("ben_id", USER).count()
    )
    roster_entries = materialize(roster.select(USER, "ben_id_base").dropna())
    roster_ids = materialize_with_ids(
        roster_entries.groupBy("ben_id_base").agg(count("*").alias("roster_users"))
    )
    billed_ids = billed.groupBy("ben_id").agg(F.sum("count").alias("line_count"))
    unmatched = materialize_with_ids(
        billed_ids.join(roster_ids, col("ben_id") == col("ben_id_base"), "left_anti")
    )

    join_keys = ["ben_id", "ben_id_base"]
    same_user_pairs = lookup(billed, roster_entries, [USER], "inner").filter(
        col("ben_id") != col("ben_id_base")
    )
    return (
        one_edit_pairs(unmatched, "ben_id", roster_ids, "ben_id_base")
        .join(
            same_user_pairs.select(*join_keys, lit(True).alias("same_user")).distinct(),
            join_keys,
            "left",
        )
        .select(
            *join_keys,
            "line_count",
            "roster_users",
            isnotnull("same_user").alias("same_user")
        )
    )


def _build_user_document_edges(
    df: DataFrame, document_cols: tuple[str, str]
) -> DataFrame:
    complete = df.dropna(subset=[USER, *document_cols])
    return complete.select(
        col(USER).alias("node"), composite_key(*document_cols).alias("link")
    )


def cluster_user_codes(lines: DataFrame, members: MemberSources) -> DataFrame:
    """Cluster user codes that share a document type and number. Unlinked codes form singleton clusters."""
    user_documents = materialize(
        _build_user_document_edges(lines, LINE_DOCUMENT)
        .union(_build_user_document_edges(members.updates, UPDATE_DOCUMENT))
        .union(_build_user_document_edges(members.roster_lines, ROSTER_DOCUMENT))
        .distinct()
    )
    components = connected_components(build_star_edges(user_documents)).drop("size")
    clustered = materialize(
        lookup(user_documents, components, ["node"]).select(
            col("node").alias(USER),
            "link",
            coalesce("component", "node").alias("cluster_code"),
        )
    )
    cluster_sizes = clustered.groupBy("cluster_code").agg(
        count_distinct(USER).alias("code_count"),
        count_distinct("link").alias("document_count"),
    )
    user_clusters = lookup(
        clustered.drop("link").distinct(),
        cluster_sizes,
        ["cluster_code"],
        like=clustered,
    )
    return user_clusters.select(USER, "cluster_code", "code_count", "document_count")


def identity_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roster numbers one edit away from each billed beneficiary number missing from the roster.

    `same_user` flags the most likely typos, where the line and the roster entry have the same user code.
    """
    return find_mistyped_documents(
        typed_lines(spark, data_dir), MemberSources.scan(spark, data_dir).roster()
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster user codes transitively linked by shared documents in lines, updates and rosters.

    Each cluster is identified by its lowest user code.
    """
    return cluster_user_codes(
        typed_lines(spark, data_dir), MemberSources.scan(spark, data_dir)
    )
