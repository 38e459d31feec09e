"""Percentile benchmarks from stored summaries.

Each competition season keeps one mergeable quantile sketch per metric. A new
delivery replaces the summaries of its own seasons only, and benchmarks over all
seasons are merged from the sketches, so old events are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchspark.functions.expressions import goal_distance
from pitchspark.sources.events import dedup_events

#: Size of a sketch; quantiles are off by about 0.3% of the ranks, also after merging.
SKETCH_SIZE = 1024
QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def season_metrics(events: DataFrame, matches: DataFrame) -> DataFrame:
    """``scope`` (competition-season), ``metric`` and ``value`` of passes and shots; unknown values are left out."""
    rows = dedup_events(events, ["Pass", "Shot"], ["event_type", "pass_length", "x", "y", "xg"])
    seasons = matches.select("match_id", F.concat_ws("-", "competition_id", "season_id").alias("scope"))
    when = lambda kind, value: F.when(F.col("event_type") == kind, value)
    metrics = F.array(
        F.struct(F.lit("pass_length").alias("metric"), when("Pass", F.col("pass_length")).alias("value")),
        F.struct(F.lit("shot_distance").alias("metric"), when("Shot", goal_distance()).alias("value")),
        F.struct(F.lit("shot_xg").alias("metric"), when("Shot", F.col("xg")).alias("value")))
    return rows.join(seasons, "match_id").select("scope", F.inline(metrics)).where("value is not null")


def store_summaries(values: DataFrame, folder: str) -> None:
    """Write the sketches of the seasons in ``values``; those of other seasons stay as they are."""
    summaries = values.groupBy("scope", "metric").agg(
        F.count("value").alias("n"), F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"))
    writer = summaries.repartition("scope").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("scope").parquet(folder)


def benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """``scope``, ``metric``, ``quantile``, ``n`` and ``value`` for each season and for "all", from the stored summaries alone."""
    seasons = spark.read.schema("metric string, n long, sketch binary, scope string").parquet(folder).select("scope", "metric", "n", "sketch")
    everything = seasons.groupBy("metric").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    both = seasons.union(everything.select(F.lit("all"), "metric", "n", "sketch"))
    # Spark takes ranks only as constants.
    ranks = F.array(*[F.struct(F.lit(quantile).alias("quantile"), F.kll_sketch_get_quantile_double("sketch", F.lit(quantile)).alias("value")) for quantile in QUANTILES])
    return both.select("scope", "metric", "n", F.inline(ranks)).select("scope", "metric", "quantile", "n", "value")
