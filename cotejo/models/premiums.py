"""Predict the expected daily premium from age band, location and billing period.

Tariffs multiply a base price by factors, so the model is linear in log space. It is fitted to the
median of each feature combination, and remaining outliers are downweighted so that monthly premiums
entered as daily ones do not bias the fit.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, greatest, lit, log, percentile_approx

from cotejo.models.traits import (
    FEATURE_TOKENS,
    constant_model,
    fit_with_hashed_features,
    is_held_out,
    save_model,
    traits,
)
from cotejo.plans.layout import LINE_ID
from cotejo.plans.lines import materialize_lines
from cotejo.sources.scratch import materialize, scratch_folder
from cotejo.sources.tables import scan_staged_lines

PREMIUM = "nov_valor_prima_dia"
FEATURE_COLUMNS = ("nov_grupo_etario", "ser_dpto", "anio", "mes")

# Medians whose absolute log residual in the initial fit exceeds this are downweighted by threshold / |residual|.
RESIDUAL_THRESHOLD = 0.1
L2_REG_PARAM = 1e-3
MAX_ITERATIONS = 30


def _tariff_features() -> Column:
    return traits({name: col(name) for name in FEATURE_COLUMNS})


def train_premium_model(lines: DataFrame) -> PipelineModel:
    """Fit a regression on lines with a positive premium, then refit with outlier medians downweighted."""
    medians = materialize(
        lines.filter(col(PREMIUM) > 0)
        .groupBy(*FEATURE_COLUMNS)
        .agg(
            percentile_approx(log(PREMIUM), 0.5).alias("label"),
            count("*").alias("weight"),
        )
        .select(_tariff_features().alias(FEATURE_TOKENS), "label", "weight")
    )
    if medians.isEmpty():
        return constant_model(None)
    regression = LinearRegression(
        weightCol="weight",
        regParam=L2_REG_PARAM,
        solver="l-bfgs",
        maxIter=MAX_ITERATIONS,
    )
    initial_fit = fit_with_hashed_features(medians, regression)
    huber_weight = RESIDUAL_THRESHOLD / greatest(
        F.abs(col("label") - col("prediction")), lit(RESIDUAL_THRESHOLD)
    )
    reweighted = (
        initial_fit.transform(medians)
        .withColumn("weight", col("weight") * huber_weight)
        .drop("prediction")
    )
    return PipelineModel([initial_fit.stages[0], regression.fit(reweighted)])


def with_expected_premium(lines: DataFrame, model: PipelineModel) -> DataFrame:
    predictions = model.transform(lines.withColumn(FEATURE_TOKENS, _tariff_features()))
    return predictions.select(
        *lines.columns, exp("prediction").alias("expected_premium")
    )


def evaluate_premium_predictions(scored: DataFrame) -> dict[str, object]:
    """Return the row count and median relative prediction error for lines with a positive premium."""
    relative_error = F.abs(col("expected_premium") - col(PREMIUM)) / col(PREMIUM)
    metrics = [
        count("*").alias("rows"),
        percentile_approx(relative_error, 0.5).alias("median_relative_error"),
    ]
    return scored.filter(col(PREMIUM) > 0).agg(*metrics).first().asDict()


def expected_premium_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save the premium model, and predict the expected daily premium for every line.

    Every fifth line is `held_out` of training. The holdout metrics are saved with the model.
    """
    lines = materialize_lines(
        scan_staged_lines(spark, data_dir), *LINE_ID, *FEATURE_COLUMNS, PREMIUM
    )
    lines = lines.select(
        *LINE_ID, *FEATURE_COLUMNS, PREMIUM, is_held_out().alias("held_out")
    )
    model = train_premium_model(lines.filter(~col("held_out")))
    scored = with_expected_premium(lines, model)
    save_model(
        spark,
        model,
        evaluate_premium_predictions(scored.filter("held_out")),
        out_dir or scratch_folder(spark),
    )
    return scored
