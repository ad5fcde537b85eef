"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source gets a word budget, which is first filled with as many full epochs as fit. For the remainder, each
document gets an exponentially distributed key divided by its quality, and documents are sampled in key order
until their cumulative size reaches the budget. Only built-in Spark expressions are used. A single running sum
spans all sources in balanced range partitions, so neither source skew nor the number of sources matters.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    nanvl,
    regexp_extract_all,
    sequence,
    size,
    struct,
    try_divide,
    when,
)

from cotejo.llm.tables import doc_id, deterministic_uniform, row_struct, sanitized_text
from cotejo.llm.tasks import stored
from cotejo.llm.words import WORD_PATTERN
from cotejo.operators.joins import lookup
from cotejo.operators.ordered import OrderedGroups

MIN_QUALITY = 1e-9


@dataclass(frozen=True)
class SourceMixer:
    """Allocates `volume` times the total word count across sources by weight, with at most `max_epochs` per source.

    `weights` is either a mapping from source to weight (0 for unlisted sources) or a sequence assigned round-robin
    to the sources in code point order, nulls last. Budget that a source cannot fill is redistributed to the others.

    `quality` names a column of positive sampling weights; any other value is treated as `MIN_QUALITY`. It defaults
    to the text's lexical diversity: the log of the distinct word count over the log of the total word count.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 4.0
    quality: str | None = None
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_epochs) < 0:
            raise ValueError(
                "There must be a weight, and no weight, volume or number of epochs may be negative"
            )

    def plan(self, documents: DataFrame) -> DataFrame:
        """Return the `size` in words and the number of `copies` to sample for each row (`doc_id`, `text`, `source`).

        Also returns `source`, `source_size` and `target`. Documents are never split, so a source can miss its
        target by up to half a document. Sampling keys are hash-based, so the result is deterministic.

        A null source is treated as a separate source. A text that is null or has no words has size 0 and is never
        sampled. Null ids and duplicate rows get no special handling; duplicates share a key, and the budget cutoff
        may fall between them. Other columns are ignored, and empty input produces an empty result.
        """
        plan_df = self._planned(stored(self._measured(documents)))
        return plan_df.select(
            "doc_id", "origin.source", "size", "source_size", "target", "copies"
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the documents with all their columns, each repeated according to its `copies` in `plan`."""
        stats_df = stored(
            self._measured(
                documents, row_struct(), monotonically_increasing_id().alias("row_id")
            )
        )
        sampled_df = (
            self._planned(stats_df.drop("row"))
            .filter(col("copies") > 0)
            .select("row_id", "copies")
        )
        repeated_df = stats_df.join(sampled_df, "row_id").select(
            "row", explode(sequence(lit(1), "copies"))
        )
        return repeated_df.select("row.*")

    def _measured(self, documents: DataFrame, *passthrough_cols: Column) -> DataFrame:
        """Compute each document's size and sampling key. The `origin` struct wraps the source as a null-safe join key."""
        words_df = documents.select(
            *passthrough_cols,
            doc_id(),
            struct("source").alias("origin"),
            regexp_extract_all(sanitized_text(), lit(WORD_PATTERN), 0).alias("words"),
            deterministic_uniform(lit(self.seed), doc_id(), "text").alias("draw"),
            (col(self.quality) if self.quality else lit(None))
            .cast("double")
            .alias("given"),
        )
        word_count = size("words").cast("long")
        lexical_diversity = log(size(array_distinct("words")) + 2) / log(word_count + 2)
        quality = (
            greatest(nanvl("given", lit(0.0)), lit(MIN_QUALITY))
            if self.quality
            else lexical_diversity
        )
        return words_df.withColumns(
            {"size": word_count, "key": -log("draw") / quality}
        ).drop("words", "draw", "given")

    def _planned(self, stats_df: DataFrame) -> DataFrame:
        ordered = OrderedGroups(
            stats_df, [], [_source_sort_order(), "key", "doc_id"]
        ).running_sum("end", col("size"))
        with_targets_df = lookup(
            ordered.rows(), self._targets(stats_df), ["origin"], like=stats_df
        )
        full_epochs = floor(try_divide("target", "source_size"))
        cumulative_size = col("end") - (col("source_end") - col("source_size"))
        is_sampled = cumulative_size - col("size") / 2 < col(
            "target"
        ) - full_epochs * col("source_size")
        return with_targets_df.withColumn(
            "copies",
            when(col("size") > 0, full_epochs + is_sampled.cast("long")).otherwise(0),
        )

    def _targets(self, stats_df: DataFrame) -> DataFrame:
        """Compute source targets by water-filling: min(weight x level, capacity), summing to the budget.

        Sources saturate in order of capacity / weight. Assuming that all sources before a given one are saturated
        gives a lower bound on the level. The bound is exact for one source, so the true level is the maximum.
        """
        sources_df = stored(
            stats_df.groupBy("origin").agg(F.sum("size").alias("source_size"))
        )
        ordered_sources = OrderedGroups(
            sources_df, [], [_source_sort_order()]
        ).running_sum("source_end", col("source_size"))
        weighted_df = stored(self._weighted(ordered_sources))
        total_words, total_weight = weighted_df.agg(
            F.sum("source_size"), F.sum("weight")
        ).first()
        capacity = col("source_size") * float(self.max_epochs)
        weight = col("weight")
        by_saturation = (
            OrderedGroups(weighted_df.filter(weight > 0), [], [capacity / weight])
            .running_sum("capacity_so_far", capacity)
            .running_sum("weight_so_far", weight)
        )
        remaining_budget = self.volume * (total_words or 0) - (
            col("capacity_so_far") - capacity
        )
        remaining_weight = (
            greatest((total_weight or 0) - col("weight_so_far"), lit(0)) + weight
        )
        level = (
            by_saturation.rows()
            .agg(F.max(remaining_budget / remaining_weight))
            .first()[0]
            or 0.0
        )
        target = least(weight * level, capacity)
        return weighted_df.select(
            "origin", "source_size", "source_end", target.alias("target")
        )

    def _weighted(self, sources: OrderedGroups) -> DataFrame:
        if isinstance(self.weights, Mapping):
            weight_rows = [
                ((source,), float(weight)) for source, weight in self.weights.items()
            ]
            sources_df = sources.rows()
            weights_df = sources_df.sparkSession.createDataFrame(
                weight_rows, "origin struct<source: string>, weight double"
            )
            return sources_df.join(weights_df, "origin", "left").fillna({"weight": 0.0})
        ranked_df = sources.row_number("rank").rows()
        weight_idx = ((col("rank") - 1) % len(self.weights)).cast("int")
        return ranked_df.withColumn(
            "weight", lit([float(weight) for weight in self.weights])[weight_idx]
        )


def _source_sort_order() -> Column:
    return asc_nulls_last("origin.source")
