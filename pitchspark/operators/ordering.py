"""Global order without a single-partition window.

``global_rank`` numbers rows 1..n in a total order (optionally within groups).
Rows are cut into value ranges by approximate quantiles of the first order
column, each range is counted, the counts become offsets (a table of one row
per range), and rows are numbered inside their range with a window that only
spans that range. The result is exact; only the range boundaries (a few
hundred numbers) visit the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _buckets_for(df: DataFrame, requested: int | None) -> int:
    if requested:
        return requested
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(16, min(4096, parts * 4))


def with_range_bucket(df: DataFrame, key: Column, buckets: int | None = None, name: str = "_bucket") -> DataFrame:
    """Add a bucket id that is non-decreasing in ``key`` (ranges of roughly equal size)."""
    b = _buckets_for(df, buckets)
    probs = [i / b for i in range(1, b)]
    bounds = df.select(key.cast("double").alias("_k")).agg(
        F.percentile_approx("_k", probs, 10000).alias("q")).first()["q"]
    splits = sorted({float(v) for v in (bounds or []) if v is not None})
    if not splits:
        return df.withColumn(name, F.lit(0))
    from pyspark.ml.feature import Bucketizer

    # Bucketizer finds the range by binary search on the JVM side.
    tmp = "_bucket_key"
    b = Bucketizer(splits=[float("-inf")] + splits + [float("inf")], inputCol=tmp, outputCol=name,
                   handleInvalid="keep")
    out = b.transform(df.withColumn(tmp, F.coalesce(key.cast("double"), F.lit(float("-inf")))))
    return out.withColumn(name, F.col(name).cast("int")).drop(tmp)


def global_rank(df: DataFrame, order: list[str], by: list[str] | None = None, name: str = "rank",
                buckets: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (within ``by`` groups).

    ``order`` must be a total order (unique within each group) for the
    numbering to be deterministic.
    """
    by = list(by or [])
    first = F.col(order[0])
    t = with_range_bucket(df, first, buckets)
    counts = t.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(w), F.lit(0))).drop("_c")
    t = t.join(offsets, by + ["_bucket"], "inner")
    inner = Window.partitionBy(*by, "_bucket").orderBy(*[F.col(c) for c in order])
    return t.withColumn(name, (F.col("_off") + F.row_number().over(inner)).cast("bigint")).drop("_bucket", "_off")


def hash_fraction(key: Column, seed: int) -> Column:
    """A seeded pseudo-random number in [0, 1) from a key; stable under repartitioning."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1_000_000)).cast("double") / 1_000_000.0


def hash_split(key: Column, seed: int, train_fraction: float) -> Column:
    """'train' for the seeded ``train_fraction`` of keys, else 'test' (no sort needed)."""
    return F.when(hash_fraction(key, seed) < train_fraction, F.lit("train")).otherwise(F.lit("test"))


def running_totals(df: DataFrame, order: list[str], values: list[str], by: list[str] | None = None,
                   prefix: str = "cum_", rank: str | None = None) -> DataFrame:
    """Running sums of ``values`` (and optionally a 1-based rank) in a total ``order``.

    The same range-bucket scheme as ``global_rank``: bucket totals become
    offsets, and the window inside a bucket spans only that bucket.
    """
    by = list(by or [])
    t = with_range_bucket(df, F.col(order[0]))
    totals = t.groupBy(*by, "_bucket").agg(
        F.count(F.lit(1)).alias("_c"), *[F.sum(v).alias(f"_t_{v}") for v in values])
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, "_bucket",
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in values])
    t = t.join(offsets, by + ["_bucket"], "inner")
    inner = (Window.partitionBy(*by, "_bucket").orderBy(*[F.col(c) for c in order])
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for v in values:
        t = t.withColumn(f"{prefix}{v}", F.col(f"_o_{v}") + F.sum(v).over(inner))
    if rank:
        t = t.withColumn(rank, (F.col("_off") + F.count(F.lit(1)).over(inner)).cast("bigint"))
    return t.drop("_bucket", "_off", *[f"_o_{v}" for v in values])


def exact_quantiles(df: DataFrame, group: str, value: str, probs: list[float]) -> DataFrame:
    """Exact quantiles per group with linear interpolation between order statistics.

    Values are ranked per group without collecting a group into one task; for
    probability q the two order statistics at 1-based positions floor and ceil
    of 1 + q(n - 1) are picked out and interpolated. One row per (group, q).
    """
    v = df.select(group, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    ranked = global_rank(v, ["_v"], by=[group], name="_pos")
    n = v.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    targets = n.select(group, "_n", F.explode(F.array(*[F.lit(float(q)) for q in probs])).alias("q"))
    targets = targets.withColumn("_h", F.lit(1.0) + F.col("q") * (F.col("_n") - 1))
    targets = targets.select(group, "q", "_h", F.floor("_h").alias("_lo"), F.ceil("_h").alias("_hi"))
    picks = targets.select(group, "q", "_h", F.explode(F.array_distinct(F.array("_lo", "_hi"))).alias("_pos"))
    joined = picks.join(ranked, [group, "_pos"], "inner")
    return joined.groupBy(group, "q").agg(
        F.min(F.struct("_pos", "_v")).alias("lo"), F.max(F.struct("_pos", "_v")).alias("hi"),
        F.first("_h").alias("_h"),
    ).select(group, "q", (F.col("lo._v") + (F.col("_h") - F.col("lo._pos")) * (F.col("hi._v") - F.col("lo._v")))
             .alias("quantile"))
