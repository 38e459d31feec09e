"""Removal of passages that an earlier document holds too.

Every window of words has an anchor: the smallest hash among the short word runs
in it. Equal windows have equal anchors, so documents are cut where the anchor
changes, and the pieces are dealt by it. Pieces whose anchor only one document
has never leave their task. The others are indexed, a shard at a time, and
streamed through the index of their shard, which tells for each window the first
document that holds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchspark.llm.batches import free_name, small_batches, utf8, window_hashes, with_computed, word_hashes
from pitchspark.llm.chunks import distinct_chunks
from pitchspark.llm.fm_index import FmIndex
from pitchspark.session import work_dir

#: Bits that tell which anchors several documents have. A crowded filter lets more pieces through, and changes no result.
FILTER_BITS = 1 << 27
#: Words of the pieces that are indexed together.
SHARD_WORDS = 1 << 20
#: Pieces whose words a task remembers to have handed on.
REMEMBERED_PIECES = 1 << 20


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def cut(texts: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """Pieces of texts whose windows share an anchor: anchor, text, first word in the text, and first and last word among all words; and all words' hashes."""
    borders, numbers, words = distinct_chunks(texts)
    hashes = word_hashes(words)[numbers]
    run = max(1, window // 3)
    if len(hashes) < window:
        return (*[np.empty(0, np.int64)] * 5, hashes)
    anchors = least_of(window_hashes(hashes, range(run)), window - run + 1)
    text = np.repeat(np.arange(len(texts)), np.diff(borders))
    place = np.arange(len(anchors))
    inside = place + window <= borders[1:][text[: len(anchors)]]
    start = place - borders[text[: len(anchors)]]
    new = np.append(True, (anchors[1:] != anchors[:-1]) | (text[1 : len(anchors)] != text[: len(anchors) - 1]))
    new |= start % (4 * window) == 0  # a word repeated for ever has one anchor
    first = np.flatnonzero(inside & (new | np.append(True, ~inside[:-1])))
    last = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True)) + window
    return anchors[first].view(np.int64), text[first], start[first], first, last, hashes


def shared_anchors(docs: DataFrame, window: int) -> np.ndarray:
    """Bits set for the anchors that documents with different ids have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2):
            anchor, text, *_ = cut(batch.column(2), window)
            doc = batch.column(0).to_numpy()[text]
            order = np.lexsort((doc, anchor))
            anchor, doc = anchor[order], doc[order]
            starts = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])) if len(anchor) else np.empty(0, np.int64)
            ends = np.append(starts[1:], len(anchor))[: len(starts)] - 1
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in (anchor[starts], doc[starts], doc[ends])], names=["anchor", "low", "high"])

    anchors = docs.mapInArrow(run, "anchor long, low long, high long").groupBy("anchor").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    bit = F.pmod("anchor", F.lit(FILTER_BITS))
    words = anchors.where("low < high").groupBy(F.shiftright(bit, 6).cast("int").alias("at")).agg(
        F.expr(f"bit_or(shiftleft(1L, cast(pmod(anchor, {FILTER_BITS}) % 64 as int)))").alias("bits")
    ).toPandas()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[words["at"].to_numpy()] = words["bits"].to_numpy(np.int64)
    return bits


def shared_pieces(docs: DataFrame, window: int) -> DataFrame:
    """``piece`` (a hash of its words), ``doc``, ``row`` and ``start`` of the pieces with a shared anchor.

    One row for each piece in a slice of texts also has the ``anchor``, and the
    smallest and largest id (``low`` and ``high``) of the slice's documents with
    the piece. Its ``words`` come once in a task at least.
    """
    known = docs.sparkSession.sparkContext.broadcast(shared_anchors(docs, window))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in small_batches(batches, 2):
            anchor, text, start, first, last, hashes = cut(batch.column(2), window)
            at = anchor % FILTER_BITS
            shared = np.flatnonzero(known.value[at >> 6] >> (at & 63) & 1)
            contents = [hashes[a:b].tobytes() for a, b in zip(first[shared].tolist(), last[shared].tolist())]
            pieces = np.array([xxhash.xxh3_64_intdigest(content) - (1 << 63) for content in contents], np.int64)
            row, doc = (batch.column(i).to_numpy()[text[shared]] for i in (1, 0))
            order = np.lexsort((doc, pieces))
            new = np.append(True, np.diff(pieces[order]) != 0)[: len(order)]
            one, other = order[new], order[np.append(new[1:], True)[: len(order)]]
            high = np.zeros(len(order), np.int64)
            high[one] = doc[other]
            untold = np.ones(len(order), bool)
            untold[one] = False
            if len(seen) > REMEMBERED_PIECES:
                seen.clear()
            words: list[bytes | None] = [None] * len(order)
            for at, piece in zip(one.tolist(), pieces[one].tolist()):
                if piece not in seen:
                    seen.add(piece)
                    words[at] = contents[at]
            columns = [pa.array(column) for column in (pieces, doc, row, start[shared])]
            columns += [pa.array(column, mask=untold) for column in (anchor[shared], doc, high)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(words, pa.binary())], names=names)

    names = ["piece", "doc", "row", "start", "anchor", "low", "high", "words"]
    return docs.mapInArrow(run, "piece long, doc long, row long, start long, anchor long, low long, high long, words binary")


def first_holders(pieces: DataFrame, window: int) -> DataFrame:
    """``piece``, ``first`` and ``end`` (words in the piece) and ``holder``: the first document that has all windows in between.

    Parts that no later document than the holder has in this piece are left out.
    """

    def result(rows: list[tuple]) -> pa.RecordBatch:
        pieces, low, high, words = zip(*rows)
        text, start, holder = FmIndex([np.frombuffer(content, np.uint64) for content in words], np.array(low), window).matches()
        wanted = holder < np.array(high)[text]
        order = np.lexsort((start[wanted], text[wanted]))
        text, start, holder = (column[wanted][order] for column in (text, start, holder))
        joined = (text[1:] == text[:-1]) & (start[1:] == start[:-1] + 1) & (holder[1:] == holder[:-1])
        first, last = (np.flatnonzero(border) for border in (np.append(True, ~joined), np.append(~joined, True))) if len(text) else (text, text)
        columns = [np.array(pieces, np.int64)[text[first]], start[first], start[last] + window, holder[first]]
        return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=["piece", "first", "end", "holder"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, current = [], 0, None
        for batch in batches:
            for anchor, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if anchor != current and size > SHARD_WORDS:
                    yield result(rows)
                    rows, size = [], 0
                rows.append(tuple(row))
                size, current = size + len(row[3]) // 8, anchor
        if rows:
            yield result(rows)

    # Dealt by anchor before they are grouped, so their words are shuffled once.
    dealt = pieces.where("anchor is not null").select("anchor", "piece", "low", "high", "words").repartition("anchor")
    contents = dealt.groupBy("anchor", "piece").agg(*[F.expr(part) for part in ("min(low)", "max(high)", "max(words)")])
    return contents.sortWithinPartitions("anchor").mapInArrow(run, "piece long, first long, end long, holder long")


def drop_repeated_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", window: int = 50, drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` without the words of any ``window`` consecutive words that a document with a smaller id holds too.

    ``text`` gets the words that stay, joined by one space; ``n_words`` and
    ``n_removed`` are the words before and those removed. Words are split at ASCII
    white space and compared as they are. Windows are judged on the texts as
    given, so a passage stays in the first document that has it, and a passage
    repeated in one document alone stays.

    A null or empty text has no words and becomes an empty one. A row without an
    id keeps all its words and takes none from others; so do rows that share an
    id among each other. Other columns pass through, except those in ``drop``;
    those named like an output are replaced.
    """
    spark = docs.sparkSession
    row = free_name(docs, "row")
    keyed = docs.withColumn(row, F.xxhash64(F.col(f"`{doc_id}`"), F.col(f"`{text}`")))
    source = keyed.where(F.col(f"`{doc_id}`").isNotNull()).select(F.col(f"`{doc_id}`").cast("long"), F.col(row), utf8(text))
    folder = work_dir(spark, "repeated_passages")
    shared_pieces(source, window).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    repeats = pieces.select("piece", "doc", "row", "start").join(first_holders(pieces, window), "piece").where("holder < doc")
    spans = repeats.groupBy(F.col("row").alias(row)).agg(
        F.collect_set(F.struct((F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("end")).alias("end"))).alias("spans")
    )

    def keep(texts: pa.Array, spans: pa.Array) -> list[pa.Array]:
        rows = []
        for value, removed in zip(texts.to_pylist(), spans.to_pylist()):
            words = value.split()
            stays = np.ones(len(words), bool)
            for span in removed or ():
                stays[span["first"] : span["end"]] = False
            kept = words if stays.all() else [words[at] for at in np.flatnonzero(stays).tolist()]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
        sizes, removed, kept = zip(*rows) if rows else ((), (), ())
        return [pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]

    found = free_name(keyed, "spans")
    joined = keyed.join(spans.withColumnRenamed("spans", found), row, "left")
    result = with_computed(joined, text, keep, f"n_words long, n_removed long, `{text}` string", [F.col(found)], [*drop, row, found])
    return result
