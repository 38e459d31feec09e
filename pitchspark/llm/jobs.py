"""Corpus jobs: each reads its table from a folder and returns its result.

Jobs that tokenise read the vocabulary file ``word_bpe_49k.json`` from the folder
in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchspark.llm.bpe import encode_and_decode, encoder_of, read_definition
from pitchspark.llm.decontamination import find_leaks
from pitchspark.llm.html_blocks import extract_main_text
from pitchspark.llm.lexical_search import search
from pitchspark.llm.license_templates import NOTICES, PHRASES, find_notices
from pitchspark.llm.line_dedup import drop_repeated_lines
from pitchspark.llm.near_duplicates import near_duplicates
from pitchspark.llm.perplexity import judge_quality
from pitchspark.llm.repeated_passages import drop_repeated_passages
from pitchspark.llm.sequences import read_documents, write_sequences
from pitchspark.llm.whitening import whiten
from pitchspark.session import work_dir
from pitchspark.sources.tables import read_table


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark texts, and where."""
    return find_leaks(texts(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents name a licence: places of the known phrases, labels of phrases and notices, and the share of words in them."""
    found = find_notices(texts(spark, data_dir), PHRASES | NOTICES).select("doc_id", "n_words", "notices")
    phrases = F.filter("notices", lambda notice: notice["label"].isin(*PHRASES))
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda notice: notice["label"]))), ",")
    covered = F.size(F.array_distinct(F.flatten(F.transform("notices", lambda notice: F.sequence(notice["first"], notice["end"] - 1)))))
    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda notice: notice["first"])).alias("first_word"),
        F.array_max(F.transform(phrases, lambda notice: notice["first"])).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("notices")).alias("labels"),
        F.when(F.col("n_words") > 0, covered / F.col("n_words")).otherwise(0.0).alias("score"),
        "notices",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that five or more of them share, as digests."""
    kept = drop_repeated_lines(texts(spark, data_dir))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates(texts(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, excess loss and verdict of the quality rules for each document."""
    return judge_quality(read_table(spark, data_dir, "documents").select("doc_id", "lang", "text"), drop=("lang", "text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents and the texts they decode to, as digests."""
    coded = encode_and_decode(texts(spark, data_dir), tokenizer_file(), drop=("text",))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token sequences of equal length and list the documents that the files hold."""
    definition = read_definition(spark, tokenizer_file())
    files = write_sequences(
        texts(spark, data_dir),
        lambda values: encoder_of(definition.value)[1].encode(values),
        work_dir(spark, "training_sequences"),
        end_id=1,
        vocabulary_size=49_408,
    )
    return read_documents(files)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark text best."""
    return search(texts(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along their four leading components, in standard deviations."""
    return whiten(read_table(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages of 50 words or more that an earlier document has, as digests."""
    kept = drop_repeated_passages(texts(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
