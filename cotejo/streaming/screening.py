"""Emit alerts for incoming staged lines that fail row-level validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sha2, split, unhex, when
from pyspark.sql.streaming import DataStreamWriter

from cotejo.operators.extract import READABLE
from cotejo.operators.rules import triggered_rules_csv
from cotejo.plans.layout import LINE_ID
from cotejo.plans.lines import UNREADABLE, candidate_lines
from cotejo.plans.verdicts import line_rules
from cotejo.streaming.feeds import (
    resolve_stream_and_output_dir,
    drain,
    deduplicate_stream,
)

ALERT_SCHEMA = "load_id bigint, linea bigint, problem string"


def build_alerts(staged_df: DataFrame) -> DataFrame:
    """Return one alert per distinct invalid line and problem.

    The duplicate rule is not applied, so alerts are never retracted. A line can be redelivered at any time,
    so there is no watermark. To keep the state small, only invalid lines are tracked, each by a payload hash.
    """
    problems = when(col(READABLE), triggered_rules_csv(line_rules())).otherwise(
        UNREADABLE
    )
    payload_hash = unhex(sha2("valor", 256))
    validated_df = candidate_lines(staged_df).select(
        *LINE_ID, "estado", payload_hash.alias("digest"), problems.alias("problems")
    )
    invalid_df = deduplicate_stream(
        validated_df.filter(col("problems") != ""), [*LINE_ID, "estado", "digest"]
    )
    return invalid_df.select(*LINE_ID, explode(split("problems", ",")).alias("problem"))


class LineScreening:
    """Appends alerts through Spark's file sink, which guarantees exactly-once writes across restarts."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self._spark = spark
        self._out_dir = out_dir

    def writer(self, staged_df: DataFrame) -> DataStreamWriter:
        sink_options = {
            "path": f"{self._out_dir}/alerts",
            "checkpointLocation": f"{self._out_dir}/checkpoint",
        }
        return (
            build_alerts(staged_df)
            .writeStream.format("parquet")
            .options(**sink_options)
        )

    def read(self) -> DataFrame:
        return self._spark.read.schema(ALERT_SCHEMA).parquet(f"{self._out_dir}/alerts")


def stream_line_screening(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the staged lines, alerting once on each line that is unparseable or fails a row-level rule."""
    staged_df, out_dir = resolve_stream_and_output_dir(
        spark, data_dir, "load_fields", out_dir
    )
    job = LineScreening(spark, out_dir)
    drain(job.writer(staged_df))
    return job.read()
