"""From raw documents to token ids, in five stages.

Each stage takes the documents that the one before it kept, from Parquet, and
all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchspark.llm.batches import free_name
from pitchspark.llm.bpe import encode_and_decode
from pitchspark.llm.decontamination import drop_leaks
from pitchspark.llm.jobs import tokenizer_file
from pitchspark.llm.line_dedup import drop_repeated_lines
from pitchspark.llm.near_duplicates import near_duplicates
from pitchspark.llm.perplexity import judge_quality
from pitchspark.session import cut_lineage, work_dir
from pitchspark.sources.tables import read_table


def with_own_columns(docs: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``operator`` makes of ``docs``, with their columns alone; those named like one that it adds keep their values."""
    aside = {name: f"column_{at}" for at, name in enumerate(docs.columns) if name not in ("doc_id", "text", "lang")}
    return operator(docs.withColumnsRenamed(aside)).select(*[F.col(aside.get(name, name)).alias(name) for name in docs.columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return with_own_columns(docs, lambda rows: judge_quality(rows).where("kept"))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many of them share; ``n_chars`` follows the text."""
    kept = with_own_columns(docs, drop_repeated_lines)
    return kept.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Rows without an id are grouped like others and kept only if no row of their
    group has one. Different texts with the same id are different documents.
    """
    key = free_name(docs, "key")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    rows = keyed.groupBy(key).agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("rows"))
    groups = near_duplicates(keyed.select(key, "text"), doc_id=key).select(F.col("doc_id").alias(key), "component_id").distinct()
    first = F.min(F.struct(F.col("id").isNull(), "id", key, "rows")).alias("first")
    kept = cut_lineage(groups.join(rows, key).groupBy("component_id").agg(first).select(f"first.{key}", "first.rows"))
    single = keyed.join(kept.where("rows = 1"), key, "left_semi")
    repeated = keyed.join(kept.where("rows > 1"), key, "left_semi").dropDuplicates([key])
    return single.union(repeated).drop(key)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark text."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with the text that they decode to."""
    # Python workers outlive a stage, and other stages need their memory.
    return encode_and_decode(docs.select("doc_id", "text"), tokenizer_file(), keep_words=False, drop=("text",))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_common_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_texts),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; each stage's result is stored in the shared working folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
