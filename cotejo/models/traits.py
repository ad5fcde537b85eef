"""Shared utilities for the supervised models: feature tokens, a 20% holdout split and model persistence.

Features are categorical, so lines with identical features are aggregated into one weighted row before fitting.
Each training iteration then scans only the distinct combinations instead of all lines.
"""

import json
import logging
from collections.abc import Mapping

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat_ws, isnull, lit

from cotejo.sources import files
from cotejo.sources.versions import current_version, new_version

log = logging.getLogger(__name__)

FEATURE_TOKENS = "traits"
HOLD_OUT_EVERY = 5

# Number of feature hash buckets. This bounds the model size even when dirty input has many distinct values.
NUM_FEATURES = 1 << 18


def is_held_out() -> Column:
    """Flag holdout rows by line number, so that all copies and reviews of a line fall in the same split."""
    return isnull("linea") | (col("linea") % HOLD_OUT_EVERY == 0)


def traits(features: Mapping[str, Column]) -> Column:
    """Build an array of `name=value` feature tokens. A null value gets its own token."""
    return array(
        [
            concat_ws("=", lit(name), value.cast("string"))
            for name, value in features.items()
        ]
    )


def fit_with_hashed_features(
    examples: DataFrame, estimator: Estimator
) -> PipelineModel:
    """Fit `estimator` on binary hashed features. Tokens unseen in training have no effect, barring hash collisions."""
    hashing_tf = HashingTF(
        inputCol=FEATURE_TOKENS,
        outputCol="features",
        numFeatures=NUM_FEATURES,
        binary=True,
    )
    return Pipeline(stages=[hashing_tf, estimator]).fit(examples)


def constant_model(prediction: float | None) -> PipelineModel:
    """Return a model that predicts a constant, as a fallback when there is insufficient training data."""
    value = "NULL" if prediction is None else prediction
    return PipelineModel(
        [
            SQLTransformer(
                statement=f"SELECT *, double({value}) AS prediction FROM __THIS__"
            )
        ]
    )


def save_model(
    spark: SparkSession,
    model: PipelineModel,
    metrics: Mapping[str, object],
    model_dir: str,
) -> None:
    """Save a model and its holdout metrics as a new version in `model_dir`."""
    with new_version(spark, model_dir) as version_dir:
        model.save(f"{version_dir}/model")
        files.write_text_atomically(
            spark, version_dir, "quality.json", json.dumps(metrics)
        )
    log.info("Stored the model in %s; on held-out rows: %s", version_dir, metrics)


def load_model(model_dir: str) -> PipelineModel:
    return PipelineModel.load(
        f"{current_version(SparkSession.active(), model_dir)}/model"
    )


def load_quality(spark: SparkSession, model_dir: str) -> dict[str, object]:
    return json.loads(
        files.read_text(spark, f"{current_version(spark, model_dir)}/quality.json")
    )
