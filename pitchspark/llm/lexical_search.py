"""Ranked lexical search for a table of items, by streaming documents through an index of the items.

The usual search is turned round: the items are indexed, and every document
passes by once. Its term counts meet the lists of items that hold each term, and
each item keeps the best documents it has seen. What is broadcast follows the
items, in blocks of bounded size, never the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchspark.llm.batches import small_batches, utf8

#: ASCII letters and digits and all bytes beyond ASCII make terms; A-Z counts as a-z.
TERM_BYTES = bytes(code if code >= 128 or chr(code).isalnum() else 0x20 for code in range(256)).lower()
#: Bytes of item texts in one index.
BLOCK_BYTES = 8 << 20
#: Documents times items, and postings, that a task works on at a time.
CELLS = 1 << 21
#: Groups in which each item's heaps are merged before the last merge.
PARTS = 64


def terms_of(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """All terms of UTF-8 texts in order, and where each text begins and ends among them."""
    plain = b"".join(texts.to_pylist()).translate(TERM_BYTES)
    offsets = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy())).astype(np.int32)
    spaced = pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(plain))
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(spaced))
    terms = split.flatten()
    filled = pc.greater(pc.binary_length(terms), 0)  # an empty text is split into one empty term
    ends = np.append(0, np.cumsum(filled.to_numpy(zero_copy_only=False)))
    return ends[split.offsets.to_numpy() - split.offsets[0].as_py()], terms.filter(filled)


@dataclass
class ItemIndex:
    """For each term, the items that hold it and how often: the places ``starts[t]`` to ``starts[t + 1]`` of ``items`` and ``times``."""

    terms: pa.Array
    starts: np.ndarray
    items: np.ndarray
    times: np.ndarray
    size: int

    @classmethod
    def of(cls, texts: pa.Array) -> ItemIndex:
        borders, terms = terms_of(texts)
        coded = terms.dictionary_encode()
        item = np.repeat(np.arange(len(texts)), np.diff(borders))
        pairs, times = np.unique(coded.indices.to_numpy().astype(np.int64) * max(1, len(texts)) + item, return_counts=True)
        term, item = np.divmod(pairs, max(1, len(texts)))
        return cls(coded.dictionary, np.searchsorted(term, np.arange(len(coded.dictionary) + 1)), item, times, len(texts))

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The text, the term and its occurrences for each pair of a text and an indexed term in it, and the number of terms of each text."""
        borders, terms = terms_of(texts)
        number = pc.fill_null(pc.index_in(terms, value_set=self.terms), -1).to_numpy()
        text = np.repeat(np.arange(len(texts)), np.diff(borders))
        known = number >= 0
        pairs, times = np.unique(text[known] * max(1, len(self.terms)) + number[known], return_counts=True)
        text, term = np.divmod(pairs, max(1, len(self.terms)))
        return text, term, times, np.diff(borders)


@dataclass
class Heaps:
    """The ``top`` best documents of each item so far, by falling score and then rising id."""

    top: int
    least: np.ndarray
    item: np.ndarray
    score: np.ndarray
    doc: np.ndarray

    @classmethod
    def empty(cls, top: int, items: int) -> Heaps:
        return cls(top, np.ones(items, np.int64), *[np.empty(0, np.int64) for _ in range(3)])

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        """Offer the documents ``docs``; ``scores`` has a row for each of them and a column for each item."""
        row, item = np.nonzero(scores >= self.least)
        if not len(row):
            return
        item, score, doc = (
            np.concatenate(both) for both in ((self.item, item), (self.score, scores[row, item]), (self.doc, docs[row]))
        )
        order = np.lexsort((doc, -score, item))
        place = np.arange(len(order)) - np.searchsorted(item[order], item[order])
        kept = order[place < self.top]
        self.item, self.score, self.doc = item[kept], score[kept], doc[kept]
        last = order[place == self.top - 1]
        self.least[item[last]] = score[last]


def corpus_counts(docs: DataFrame, index) -> tuple[int, int, np.ndarray]:
    """The documents with a term, the terms of all documents, and the documents that hold each indexed term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = index.value
        holders, filled, total = np.zeros(len(known.terms), np.int64), 0, 0
        for batch in small_batches(batches, 1):
            _, term, _, sizes = known.counts(batch.column(1))
            holders += np.bincount(term, minlength=len(holders))
            filled, total = filled + int((sizes > 0).sum()), total + int(sizes.sum())
        term = np.flatnonzero(holders)
        columns = [np.append([-1, -2], term), np.append([filled, total], holders[term])]
        yield pa.RecordBatch.from_arrays([pa.array(column.astype(np.int64)) for column in columns], names=["term", "count"])

    sums = docs.mapInArrow(run, "term long, count long").groupBy("term").agg(F.sum("count").alias("count")).toPandas()
    found = dict(zip(sums["term"].tolist(), sums["count"].tolist()))
    return found.get(-1, 0), found.get(-2, 0), np.array([found.get(term, 0) for term in range(len(index.value.terms))], np.int64)


def best_in_tasks(docs: DataFrame, index, filled: int, total: int, holders: np.ndarray, top: int) -> DataFrame:
    """``item`` (its number in the index), ``doc`` and ``score``: each task's heaps."""
    weights = np.floor(1000 * np.log((2 * filled + 2) / (2 * holders + 1))).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = index.value
        heaps = Heaps.empty(top, known.size)
        fan_out = np.diff(known.starts)
        for batch in small_batches(batches, 1):
            docs = batch.column(0).to_numpy()
            text, term, times, sizes = known.counts(batch.column(1))
            length = 75 + 25 * sizes * filled // max(1, total)
            value = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * length[text]))
            work = np.bincount(text, np.maximum(fan_out[term], 1), len(docs)) + known.size
            run_of = np.cumsum(work).astype(np.int64) // CELLS
            for group in np.unique(run_of):
                first, last = np.searchsorted(run_of, [group, group + 1])
                own = slice(*np.searchsorted(text, [first, last]))
                fan = fan_out[term[own]]
                place = np.arange(fan.sum()) - np.repeat(np.cumsum(fan) - fan, fan) + np.repeat(known.starts[term[own]], fan)
                scores = np.zeros((last - first) * known.size, np.int64)
                np.add.at(scores, np.repeat(text[own] - first, fan) * known.size + known.items[place], np.repeat(value[own], fan) * known.times[place])
                heaps.add(scores.reshape(last - first, known.size), docs[first:last])
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in (heaps.item, heaps.doc, heaps.score)], names=["item", "doc", "score"])

    return docs.mapInArrow(run, "item long, doc long, score long")


def search(
    docs: DataFrame, items: DataFrame, top: int = 20, text: str = "text", doc_id: str = "doc_id", item_text: str = "text", item_id: str = "item_id"
) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score``: the ``top`` documents for each row of ``items``, best first.

    A term's weight is the logarithm of how rare it is among the documents, in
    thousandths. A document gains by each occurrence, less and less, and the more
    the shorter it is. All of it is integer arithmetic, so equal documents have
    equal scores; these are ranked by id.

    A null text has no terms. An item without a term of any document has no row.
    Repeated rows of ``items`` are one item; different texts with the same id are
    ranked apart. A document without an id counts as a document but can't be
    named, so it is not ranked. Other columns are not read.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(f"`{doc_id}`").cast("long"), utf8(text))
    wanted = items.select(F.col(f"`{item_id}`").alias("item_id"), utf8(item_text).alias("text")).distinct()
    blocks = 1 + (wanted.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_BYTES
    found = None
    for block in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        index = spark.sparkContext.broadcast(ItemIndex.of(rows["text"].combine_chunks().cast(pa.binary())))
        counts = corpus_counts(source, index)
        best = best_in_tasks(source.where(F.col(source.columns[0]).isNotNull()), index, *counts, top)
        numbered = rows.select(["item_id"]).append_column("item", pa.array(np.arange(len(rows))))
        numbers = spark.createDataFrame(numbered) if len(rows) else wanted.select("item_id", F.lit(0).cast("long").alias("item")).limit(0)
        named = best.join(F.broadcast(numbers), "item").withColumn("block", F.lit(block))
        found = named if found is None else found.union(named)
    order = [F.desc("score"), F.asc("doc")]
    part = Window.partitionBy("block", "item", F.pmod(F.xxhash64("doc"), F.lit(PARTS))).orderBy(*order)
    merged = found.withColumn("place", F.row_number().over(part)).where(F.col("place") <= top)
    ranked = merged.withColumn("rank", F.row_number().over(Window.partitionBy("block", "item").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select("item_id", "rank", F.col("doc").alias("doc_id"), "score")
