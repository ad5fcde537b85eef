"""Predict rejection probability from past manual reviews, so the riskiest lines can be reviewed first."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, signum, split, try_divide

from cotejo.functions import money
from cotejo.functions.calendar import days_covered
from cotejo.functions.shapes import magnitude, text_shape
from cotejo.models.traits import (
    FEATURE_TOKENS,
    constant_model,
    fit_with_hashed_features,
    is_held_out,
    save_model,
    traits,
)
from cotejo.operators.joins import lookup
from cotejo.operators.ordered import OrderedGroups
from cotejo.plans.evidence import line_evidence
from cotejo.plans.layout import LINE_ID, PERIOD, USER, VERDICT
from cotejo.plans.lines import materialize_lines
from cotejo.plans.members import MemberSources
from cotejo.plans.verdicts import is_ok, with_verdict
from cotejo.sources.scratch import materialize, scratch_folder
from cotejo.sources.tables import read_table, scan_staged_lines

LABEL = "rechazada"
L2_REG_PARAM = 0.01
MAX_ITERATIONS = 30


def _line_features() -> Column:
    """Build feature tokens from a line's failed rules and other attributes a reviewer would notice."""
    gross = money.gross_amount("nov_dias_cobrados", "nov_valor_prima_dia")
    features = {
        "gross_ok": money.within_tolerance("nov_valor_prorrateo", gross),
        "days_fit_period": col("nov_dias_cobrados") == days_covered(*PERIOD),
        "days": magnitude("nov_dias_cobrados"),
        "premium": magnitude("nov_valor_prima_dia"),
        "net": magnitude("nov_valor_neto"),
        "discount_sign": signum("nov_descuento"),
        "user_code": text_shape(col(USER)),
    }
    return concat(split("failed_rules", ","), traits(features))


def build_line_features(
    validated_lines: DataFrame, members: MemberSources, like: DataFrame | None = None
) -> DataFrame:
    """Return each validated line's ID, verdict and feature tokens, including the member check results."""
    featurized = validated_lines.withColumn(FEATURE_TOKENS, _line_features())
    evidence = line_evidence(
        featurized, members, *LINE_ID, VERDICT, FEATURE_TOKENS, like=like
    )
    checks = {
        "matched_and_amounts_ok": array(col("update_count") > 0, "amounts_ok"),
        "identity_ok": col("identity_ok"),
    }
    return evidence.select(
        *LINE_ID, VERDICT, concat(FEATURE_TOKENS, traits(checks)).alias(FEATURE_TOKENS)
    )


def build_labelled_examples(
    reviews: DataFrame, lines: DataFrame, members: MemberSources
) -> DataFrame:
    """Join line features to the review decisions that match exactly one materialized line."""
    labelled = reviews.filter(col(LABEL).isin(0, 1))
    unique_ids = lines.groupBy(*LINE_ID).count().filter(col("count") == 1).drop("count")
    reviewed_ids = unique_ids.join(
        labelled.select(*LINE_ID).distinct(), list(LINE_ID), "left_semi"
    )
    reviewed_lines = lookup(
        with_verdict(lines), reviewed_ids, LINE_ID, "left_semi", like=lines
    )
    return lookup(
        labelled,
        build_line_features(reviewed_lines, members, like=lines),
        LINE_ID,
        "inner",
    )


def train_rejection_model(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression with an L2 penalty, or a constant model if there are fewer than two classes."""
    weighted_examples = materialize(examples.groupBy(FEATURE_TOKENS, LABEL).count())
    labels = [
        row[LABEL] for row in weighted_examples.select(LABEL).distinct().collect()
    ]
    if len(labels) < 2:
        return constant_model(labels[0] if labels else 0.5)
    regression = LogisticRegression(
        labelCol=LABEL, weightCol="count", regParam=L2_REG_PARAM, maxIter=MAX_ITERATIONS
    )
    return fit_with_hashed_features(weighted_examples, regression)


def with_reject_score(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the predicted rejection probability to the output of `build_line_features`."""
    scored = model.transform(features)
    score = (
        vector_to_array(col("probability"))[1]
        if "probability" in scored.columns
        else col("prediction")
    )
    return scored.select(*features.columns, score.alias("reject_score"))


def area_under_roc(scored: DataFrame, score: Column) -> float | None:
    """Compute ROC AUC: the probability that a rejected row outscores an accepted one, counting ties as half."""
    accepted = col("accepted")
    rejected = col("rejected")
    counts = [
        F.sum(1.0 - col(LABEL)).alias("accepted"),
        F.sum(col(LABEL).cast("double")).alias("rejected"),
    ]
    counts_by_score = materialize(scored.groupBy(score.alias("score")).agg(*counts))
    ranked = (
        OrderedGroups(counts_by_score, [], ["score"])
        .running_sum("accepted_so_far", accepted)
        .rows()
    )
    u_statistic = F.sum(rejected * (col("accepted_so_far") - accepted / 2))
    return ranked.agg(
        try_divide(u_statistic, F.sum(accepted) * F.sum(rejected))
    ).first()[0]


def review_rejection_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save the rejection model, and score past review decisions.

    Every fifth line is `held_out` of training. The holdout ROC AUC is saved with the model.
    """
    lines = materialize_lines(scan_staged_lines(spark, data_dir))
    reviews = read_table(spark, data_dir, "line_reviews")
    examples = build_labelled_examples(
        reviews, lines, MemberSources.scan(spark, data_dir)
    )
    examples = materialize(examples.withColumn("held_out", is_held_out()))
    model = train_rejection_model(examples.filter(~col("held_out")))
    scored = with_reject_score(examples, model)
    held_out = scored.filter("held_out")
    metrics = {
        "rows": held_out.count(),
        "area_under_roc": area_under_roc(held_out, col("reject_score")),
        "area_under_roc_of_verdict": area_under_roc(
            held_out, (~is_ok()).cast("double")
        ),
    }
    save_model(spark, model, metrics, out_dir or scratch_folder(spark))
    return scored.select("review_id", *LINE_ID, LABEL, "held_out", "reject_score")
