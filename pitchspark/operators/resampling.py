"""Random samples of exact size that depend on the rows' keys and a seed alone, not on their order or partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchspark.operators.ordering import global_rank


def shuffled(df: DataFrame, key: str, seed: int) -> DataFrame:
    """``df`` with its place ``_at``, from 1, in a random order."""
    return global_rank(df.withColumn("_hash", F.xxhash64(key, F.lit(seed))), ["_hash", key], name="_at").drop("_hash")


def draw(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """``size`` rows drawn without replacement; all, if there are fewer."""
    return shuffled(df, key, seed).where(F.col("_at") <= size).drop("_at")


def draw_again(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """``size`` rows drawn with replacement; none, if ``df`` has none."""
    draws = df.sparkSession.range(size).crossJoin(F.broadcast(df.agg(F.count(F.lit(1)).alias("rows")).where("rows > 0")))
    places = draws.select((F.pmod(F.xxhash64("id", F.lit(seed)), "rows") + 1).alias("_at"))
    return places.join(shuffled(df, key, seed), "_at").drop("_at")


def balanced(df: DataFrame, label: str, key: str, how: str, seed: int = 42) -> DataFrame:
    """``df`` with as many rows labelled 1 as others.

    ``how`` is "over" to draw the rarer class again up to the size of the other,
    or "under" to draw from the commoner one down to the size of the rarer.
    """
    positive = F.coalesce(F.col(label) == 1, F.lit(False))
    ones, others = df.agg(F.count_if(positive), F.count_if(~positive)).first()
    rare, common = (df.where(positive), df.where(~positive)) if ones <= others else (df.where(~positive), df.where(positive))
    if ones == others:
        return df
    if how == "over":
        return common.unionByName(draw_again(rare, key, max(ones, others), seed))
    return rare.unionByName(draw(common, key, min(ones, others), seed))
