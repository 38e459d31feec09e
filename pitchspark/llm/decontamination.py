"""Benchmark passages in training texts, found with spaced seeds.

A seed is a mask over neighbouring words that ignores some of them, so a hit
survives substitutions at the ignored places. The seed hashes of both sides are
joined, and the words around each hit are then compared place by place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchspark.llm.batches import free_name, small_batches, utf8, window_hashes, word_hashes
from pitchspark.llm.license_templates import WORD_BYTES
from pitchspark.session import cut_lineage

#: 1: the word counts; 0: any word.
SEEDS = ("1110100101", "11010001011", "1100110010001")
#: Texts with fewer words are also joined by runs of neighbouring words, because few places of a seed fit into them.
SEEDED_WORDS = 12
#: From so many words on, either half of a short text is searched for, so one differing word does not hide it from the comparison.
HALVED_WORDS = 9


def text_words(text: bytes) -> np.ndarray:
    """Hashes of the runs of letters and digits in a text, in lower case."""
    if not text.isascii():
        text = text.decode("utf-8", "replace").lower().encode()
    return word_hashes(text.translate(WORD_BYTES).split())


def seed_hashes(words: np.ndarray, seeds: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every seed at every place where it fits, and the places."""
    found = []
    for number, seed in enumerate(seeds, 1):
        hashes = window_hashes(words, [at for at, mark in enumerate(seed) if mark == "1"])
        found.append((hashes + np.uint64(number), np.arange(len(hashes))))
    return np.concatenate([hashes for hashes, _ in found]), np.concatenate([places for _, places in found])


def run_hashes(words: np.ndarray, run: int) -> np.ndarray:
    """The hash of every run of ``run`` neighbouring words."""
    return window_hashes(words, range(run)) - np.uint64(run)


def short_text_runs(count: int) -> list[tuple[int, int]]:
    """First word and length of the runs that stand for a short text: all of its words, or each half."""
    if not 0 < count < SEEDED_WORDS:
        return []
    return [(0, count)] if count < HALVED_WORDS else [(0, count // 2), (count // 2, count - count // 2)]


def filter_places(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of each hash in a Bloom filter of ``size`` bits."""
    return hashes % np.uint64(size), (hashes >> np.uint64(32)) * np.uint64(0x9E3779B1) % np.uint64(size)


def benchmark_seeds(items: DataFrame, seeds: tuple[str, ...], size: int) -> DataFrame:
    """``hash``, ``item``, ``item_at``, ``run`` and the filter's ``bits`` for every seed and run of every benchmark text.

    ``run`` is the length of a run of words, and 0 for a seed.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = text_words(text)
                hashes, places = seed_hashes(words, seeds)
                runs = short_text_runs(len(words))
                lengths = np.concatenate([np.zeros(len(hashes), np.int64), np.array([run for _, run in runs], np.int64)])
                hashes = np.concatenate([hashes, *[run_hashes(words[start : start + run], run) for start, run in runs]])
                places = np.concatenate([places, np.array([start for start, _ in runs], np.int64)])
                bits = np.stack(filter_places(hashes, size), axis=1).ravel().astype(np.int64)
                borders = pa.array(np.arange(len(hashes) + 1, dtype=np.int32) * 2)
                columns = [pa.array(hashes.view(np.int64)), pa.array([item] * len(hashes), pa.int64()), pa.array(places, pa.int32()), pa.array(lengths, pa.int32())]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.ListArray.from_arrays(borders, pa.array(bits))], names=["hash", "item", "item_at", "run", "bits"]
                )

    return items.mapInArrow(run, "hash long, item long, item_at int, run int, bits array<long>")


def seed_filter(found: DataFrame, size: int) -> np.ndarray:
    """A Bloom filter of the benchmark's hashes; its size bounds what reaches the driver."""
    bits = found.select(F.explode("bits").alias("bit"))
    words = bits.groupBy((F.col("bit") / 64).cast("long").alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits"))
    rows = words.toPandas()
    packed = np.zeros(size // 64, np.int64)
    packed[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return packed.view(np.uint8)


def best_overlap(doc: np.ndarray, item: np.ndarray, shift: int, penalty: int) -> tuple[int, int, int]:
    """The stretch of ``doc`` that agrees best with ``item`` laid at ``shift``: equal words, first word, end.

    Each equal word adds 1 and each other one takes ``penalty`` off.
    """
    start, end = max(0, shift), min(len(doc), shift + len(item))
    equal = doc[start:end] == item[start - shift : end - shift]
    sums = np.concatenate([[0], np.cumsum(np.where(equal, 1, -penalty))])
    lows = np.minimum.accumulate(sums)
    last = int(np.argmax(sums - lows))
    first = int(np.argmin(sums[: last + 1]))
    return int(equal[first:last].sum()), start + first, start + last


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    item_text: str = "text",
    seeds: tuple[str, ...] = SEEDS,
    min_words: int = 13,
    min_share: float = 0.8,
    penalty: int = 3,
    filter_size: int = 1 << 25,
) -> DataFrame:
    """One row per document and benchmark text that it holds: ``doc_id``, ``item_id``, ``first_word``, ``end_word``, ``n_equal``, ``n_item_words``.

    A document holds a text if a stretch of it has at least ``min_words`` equal
    words in the same places, or ``min_share`` of a shorter text; up to one word
    in ``penalty`` + 1 may differ. The best stretch is returned, the first one
    among equals. Words are runs of letters and digits in lower case.

    Benchmark texts of fewer than nine words are found where all their words
    stand in a row. Null and empty texts are found nowhere. Rows that share an id count as one document, a document without an
    id is reported with null. Other columns are not read.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("long").alias("item"), utf8(item_text).alias("item_text"))
    tests = cut_lineage(benchmark_seeds(items, seeds, filter_size))
    runs = [row.run for row in tests.where("run > 0").select("run").distinct().collect()]  # fewer than HALVED_WORDS lengths
    known = spark.sparkContext.broadcast(seed_filter(tests, filter_size))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def present(bits: np.ndarray) -> np.ndarray:
            return known.value[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1 == 1

        for batch in small_batches(batches, 1):
            rows = []
            for owner, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = text_words(value)
                hashes, places = seed_hashes(words, seeds)
                if runs:
                    found_runs = [run_hashes(words, run) for run in runs]
                    hashes = np.concatenate([hashes, *found_runs])
                    places = np.concatenate([places, *[np.arange(len(found)) for found in found_runs]])
                first, second = filter_places(hashes, filter_size)
                hit = np.flatnonzero(present(first))
                hit = hit[present(second[hit])]
                if len(hit):
                    rows.append((owner, value, places[hit], hashes[hit].view(np.int64)))
            owners, values, at, found = zip(*rows) if rows else ([], [], [], [])
            types = [pa.int64(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64())]
            arrays = [pa.array(column, kind) for column, kind in zip((owners, values, at, found), types)]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc", "doc_text", "at", "hash"])

    hits = docs.select(F.col(doc_id).cast("long").alias("doc"), utf8(text)).mapInArrow(
        candidates, "doc long, doc_text binary, at array<int>, hash array<long>"
    )
    hits = cut_lineage(hits.withColumn("row", F.monotonically_increasing_id()))
    shifts = (
        hits.select("row", F.inline(F.arrays_zip("at", "hash")))
        .join(tests, "hash")
        .groupBy("row", "item")
        .agg(F.collect_set(F.col("at") - F.col("item_at")).alias("shifts"))
    )
    pairs = shifts.join(hits.select("row", "doc", "doc_text"), "row").join(items, "item")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for owner, item, value, other, at in zip(*(column.to_pylist() for column in batch.columns)):
                words, wanted = text_words(value), text_words(other)
                equal, first, end = max((best_overlap(words, wanted, shift, penalty) for shift in at), key=lambda found: (found[0], -found[1]))
                if equal >= min(min_words, min_share * len(wanted)):
                    rows.append((owner, item, first, end, equal, len(wanted)))
            columns = zip(*rows) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names=names)

    names = ["doc_id", "item_id", "first_word", "end_word", "n_equal", "n_item_words"]
    verified = pairs.select("doc", "item", "doc_text", "item_text", "shifts").mapInArrow(verify, ", ".join(f"{name} long" for name in names))
    best = F.max(F.struct("n_equal", (-F.col("first_word")).alias("order"), *names[2:4], "n_item_words"))
    return verified.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", *[f"best.{name}" for name in names[2:]])


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark text; those without an id stay."""
    leak = free_name(docs, "leak")
    leaks = find_leaks(docs, benchmark, text=text, doc_id=doc_id, **options).select(F.col("doc_id").alias(leak)).distinct()
    return docs.join(leaks, F.col(doc_id).cast("long") == F.col(leak), "left_anti")
