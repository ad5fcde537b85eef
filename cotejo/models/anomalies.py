"""Unsupervised anomaly scoring for accepted lines.

Each feature (`aspect`) of a line is a bucketed value conditioned on a context, such as the premium's
magnitude given the age band. Its surprisal is -log2 of the value's relative frequency in that context.
The score is the total surprisal in bits, so it requires only counts and can be explained per feature.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    datediff,
    desc,
    greatest,
    inline,
    isnotnull,
    lit,
    log2,
    struct,
    try_divide,
    when,
)

from cotejo.functions.calendar import days_covered
from cotejo.functions.money import zero_if_null
from cotejo.functions.shapes import magnitude
from cotejo.operators.joins import lookup
from cotejo.operators.ordered import OrderedGroups
from cotejo.plans.amounts import TAX, reconcile_per_tax_rate
from cotejo.plans.layout import LINE_ID, PERIOD, USER
from cotejo.plans.lines import materialize_lines
from cotejo.plans.members import scan_clean_updates
from cotejo.plans.verdicts import is_ok, with_verdict
from cotejo.sources.scratch import ROW_ID, materialize
from cotejo.sources.tables import scan_staged_lines

_LINE_COLUMNS = (ROW_ID, *LINE_ID, USER)
_CELL_KEY = ("aspect", "context", "value")


def _percent(numerator: Column, denominator: Column) -> Column:
    return F.round(
        100 * try_divide(numerator.cast("double"), denominator.cast("double"))
    )


def _feature_columns() -> dict[str, Column]:
    days = col("nov_dias_cobrados")
    premium = col("nov_valor_prima_dia")
    gross = zero_if_null("nov_valor_prorrateo")
    discounted = zero_if_null("nov_valor_con_dcto")
    return {
        "premium": magnitude(premium),
        "days": magnitude(days),
        "days_beyond_period": magnitude(days - days_covered(*PERIOD)),
        "days_billed_late": magnitude(
            greatest(datediff("nov_fec_ini_facturacion", PERIOD[1]), lit(0))
        ),
        "days_billed_ahead": magnitude(
            greatest(datediff(PERIOD[1], "nov_fec_fin_facturacion"), lit(0))
        ),
        "gross_percent_of_days_times_premium": _percent(gross, days * premium),
        "discount_percent": _percent(zero_if_null("nov_descuento"), gross),
        "tax_percent": _percent(zero_if_null("nov_iva"), discounted),
    }


# Context column for each feature. Features not listed here are conditioned on the adjustment type.
_FEATURE_CONTEXTS = {
    "premium": "nov_grupo_etario",
    "tax_percent": "tax_fits_a_known_rate",
}


def _extract_features(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Materialize the features of each accepted line, then unpivot them to one row per line and feature."""
    features = _feature_columns()
    line_features = (
        reconcile_per_tax_rate(with_verdict(lines).filter(is_ok()), updates, like=lines)
        .groupBy(
            *_LINE_COLUMNS,
            "nov_tipo",
            "nov_grupo_etario",
            *(value.alias(name) for name, value in features.items())
        )
        .agg(
            bool_or(when(isnotnull("update_count"), col(TAX.flag))).alias(
                "tax_fits_a_known_rate"
            )
        )
    )
    feature_structs = [
        struct(
            lit(name).alias("aspect"),
            coalesce(
                col(_FEATURE_CONTEXTS.get(name, "nov_tipo")).cast("string"), lit("none")
            ).alias("context"),
            coalesce(col(name).cast("string"), lit("none")).alias("value"),
        )
        for name in [*features, "tax_fits_a_known_rate"]
    ]
    return materialize(line_features).select(
        *_LINE_COLUMNS, inline(array(feature_structs))
    )


def score_anomalies(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute an anomaly score and rank for each accepted line. `lines` must be materialized."""
    features = _extract_features(lines, updates)
    counts = features.groupBy(*_CELL_KEY).count()
    context_totals = counts.groupBy("aspect", "context").agg(
        F.sum("count").alias("peers")
    )
    bits = log2(col("peers") / col("count")).cast("decimal(9,6)").alias("bits")
    surprisals = materialize(
        lookup(counts, context_totals, ["aspect", "context"]).select(*_CELL_KEY, bits)
    )

    top_feature = F.max(struct("bits", "aspect", "value"))
    scored = lookup(features, surprisals, _CELL_KEY).groupBy(*_LINE_COLUMNS)
    scored = scored.agg(
        F.sum("bits").cast("double").alias("anomaly_score"),
        top_feature["aspect"].alias("oddest_aspect"),
        top_feature["value"].alias("oddest_value"),
    )
    order = [
        desc("anomaly_score"),
        *map(asc_nulls_last, (*LINE_ID, USER, "oddest_aspect", "oddest_value")),
    ]
    return (
        OrderedGroups(materialize(scored.drop(ROW_ID)), [], order)
        .row_number("anomaly_rank")
        .rows()
    )


def line_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all accepted lines by an anomaly score based on days, premium, discount, tax and dates.

    `oddest_aspect` and `oddest_value` identify the feature that contributed most to a line's score.
    """
    return score_anomalies(
        materialize_lines(scan_staged_lines(spark, data_dir)),
        scan_clean_updates(spark, data_dir),
    )
