"""Train/validation/test splits and cross-validation folds.

Spark rows have no position, so every split takes an explicit total order.
Splits that need a position over the whole table (exact sizes, contiguous
folds, expanding windows) number rows with ``ordering.global_rank``, which
never puts the table into one partition. Splits that only need a stable coin
flip hash the key, so they do not depend on partitioning or on a sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchspark.operators.ordering import global_rank, hash_fraction


def chronological_split(matches: DataFrame, by=("competition_id", "season_id"),
                        fraction_num: int = 2, fraction_den: int = 3) -> DataFrame:
    """First floor(2n/3) matches of each pool by (kickoff, match_id) train, the rest validate.

    A pool is one competition season, so the window partition is bounded by the
    matches of one season.
    """
    w = Window.partitionBy(*by).orderBy("kickoff", "match_id")
    n = F.count(F.lit(1)).over(Window.partitionBy(*by))
    t = matches.select("match_id", *by, F.row_number().over(w).cast("bigint").alias("position"), n.alias("_n"))
    cut = F.floor(F.col("_n") * fraction_num / fraction_den)
    return t.select("match_id", *by, "position",
                    F.when(F.col("position") <= cut, F.lit("train")).otherwise(F.lit("valid")).alias("split"))


def _contiguous_fold(pos, n: int, k: int):
    """0-based block of 1-based position ``pos`` when n rows form k blocks, the first n mod k longer."""
    q, r = divmod(n, k)
    i = pos - 1
    long_rows = r * (q + 1)
    if q == 0:
        return i.cast("int")
    return F.when(i < long_rows, F.floor(i / (q + 1))).otherwise(
        F.lit(r) + F.floor((i - long_rows) / q)).cast("int")


def kfold_assign(df: DataFrame, order: list[str], k: int = 5, stratify: str | None = None) -> DataFrame:
    """Adds ``fold`` (contiguous blocks in ``order``) and, with ``stratify``, ``stratified_fold``.

    Stratified folds deal the rows of each label value to folds 0..k-1 in turn,
    so every fold gets the same share of each value.
    """
    ranked = global_rank(df, order, name="_pos")
    n = ranked.count()
    out = ranked.withColumn("fold", _contiguous_fold(F.col("_pos"), n, k)).drop("_pos")
    if stratify is not None:
        out = global_rank(out, order, by=[stratify], name="_spos")
        out = out.withColumn("stratified_fold", F.pmod(F.col("_spos") - 1, F.lit(k)).cast("int")).drop("_spos")
    return out


def time_series_folds(df: DataFrame, order: list[str], key: str = "match_id", k: int = 5) -> DataFrame:
    """Expanding-window folds: fold f trains on the first n - (k-f+1)t rows and tests on the next t.

    t = floor(n / (k + 1)). One row per (fold, key) that a fold uses.
    """
    ranked = global_rank(df.select(key, *[c for c in order if c != key]), order, name="_pos")
    n = ranked.count()
    t = n // (k + 1)
    folds = ranked.select(key, "_pos", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("fold"))
    train_end = F.lit(n) - (F.lit(k) - F.col("fold") + 1) * F.lit(t)
    role = (F.when(F.col("_pos") <= train_end, F.lit("train"))
            .when(F.col("_pos") <= train_end + F.lit(t), F.lit("test")))
    return (folds.select(F.col("fold").cast("int").alias("fold"), key, role.alias("role"))
            .filter(F.col("role").isNotNull()))


def random_split(df: DataFrame, key: str, fractions=(0.7, 0.15, 0.15),
                 names=("train", "validation", "test"), seed: int = 42) -> DataFrame:
    """Seeded split with exact sizes: rows ranked by a hash of the key.

    The first floor(f1 n) rows of the hash order go to the first part, the next
    floor(f2 n) to the second, the rest to the last. The hash depends only on
    the key and the seed, so the split is the same however the data is
    partitioned.
    """
    h = df.withColumn("_h", hash_fraction(F.col(key), seed))
    ranked = global_rank(h, ["_h", key], name="hash_rank")
    n = ranked.count()
    bounds, acc = [], 0
    for f in fractions[:-1]:
        acc += int(n * f)
        bounds.append(acc)
    split = None
    for b, name in zip(bounds, names):
        cond = F.col("hash_rank") <= b
        split = F.when(cond, F.lit(name)) if split is None else split.when(cond, F.lit(name))
    split = F.lit(names[-1]) if split is None else split.otherwise(F.lit(names[-1]))
    return ranked.withColumn("split", split).drop("_h")


def hash_partition(df: DataFrame, key: str, train_fraction: float, seed: int = 42,
                   names=("train", "test")) -> DataFrame:
    """Adds ``split``: the seeded ``train_fraction`` of keys by hash is the first name."""
    return df.withColumn("split", F.when(hash_fraction(F.col(key), seed) < train_fraction, F.lit(names[0]))
                         .otherwise(F.lit(names[1])))
