"""Document quality classification with a small neural network over pooled word vectors."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from cotejo.llm.arrays import from_binary, to_binary
from cotejo.llm.network import MLPClassifier
from cotejo.llm.tables import bounded_sample, doc_id, sanitized_text
from cotejo.llm.tasks import map_chunks, stored, text_chunks
from cotejo.llm.word_vectors import WordVectors
from cotejo.operators.groups import first_per_key
from cotejo.sources.workers import ship_library

# Favor recall: dropping a good document costs more than keeping a borderline one.
MIN_SCORE = 0.3
# Floating-point error in matrix products depends on a row's position in its chunk. Round so identical texts tie.
SCORE_DIGITS = 12


@dataclass(frozen=True)
class QualityClassifier:
    """Scores text quality from word features only. The model is a few megabytes regardless of corpus size."""

    vectors: WordVectors
    network: MLPClassifier

    @classmethod
    def train(
        cls, documents: DataFrame, labels: DataFrame, max_labelled: int = 50_000
    ) -> Self:
        """Train word vectors on all `documents` (`doc_id`, `text`), and the network on those with `labels`.

        `labels` (`doc_id`, `quality`) is 1 for good documents and 0 for bad ones. The network is fitted on the
        driver, on at most `max_labelled` documents sampled by hash. Labels with any other value, or with a null or
        unknown id, are ignored. Multiple labels for one id are averaged. If several texts share an id, the one with
        the lowest hash is used. With no labels, every text scores 0.5. Other columns are ignored.
        """
        vectors = WordVectors.learn(documents)
        texts = documents.select(doc_id(), sanitized_text())
        valid_labels = labels.select(doc_id(), col("quality").cast("double")).filter(
            col("quality").isin(0, 1)
        )
        mean_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("label"))
        matched_labels = stored(
            mean_labels.join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
        )
        sampled = texts.join(
            broadcast(bounded_sample(matched_labels, "doc_id", max_labelled)), "doc_id"
        )

        def pool_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
            pooled = to_binary(
                vectors.pool(chunk["text"]).ravel(),
                np.full(len(chunk), vectors.pooled_size),
            )
            return chunk.drop_columns("text").append_column("pooled", pooled)

        hashed = sampled.withColumn("text_hash", xxhash64("text"))
        pooled = map_chunks(
            hashed,
            pool_chunk,
            "doc_id long, label double, text_hash long, pooled binary",
        )
        examples = (
            first_per_key(pooled, ["doc_id"], ["text_hash"]).toArrow().sort_by("doc_id")
        )
        features = from_binary(examples["pooled"], np.float32)[0].reshape(
            -1, vectors.pooled_size
        )
        return cls(vectors, MLPClassifier.fit(features, examples["label"].to_numpy()))

    def with_scores(self, documents: DataFrame) -> DataFrame:
        """Add or replace `score`, the probability that the full `text` is good. Null text is scored as empty."""
        return documents.withColumn("score", self._score(documents.sparkSession))

    def keep_good(
        self, documents: DataFrame, min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Return the rows that score at least `min_score`, unchanged and including duplicates."""
        return documents.filter(self._score(documents.sparkSession) >= min_score)

    def _score(self, spark: SparkSession) -> Column:
        ship_library(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            model = broadcast_model.value
            features = np.vstack(
                [model.vectors.pool(chunk) for chunk in text_chunks(texts)]
            )
            return pa.array(model.network.probabilities(features).round(SCORE_DIGITS))

        return quality_score(sanitized_text())
