"""Removal of lines that many documents repeat.

Two Bloom filters of a fixed size hold the line hashes seen once and those seen
again. Only lines that the second filter suspects are shuffled, to count their
documents exactly and to choose the document that keeps them.

Texts stay where they are read: every task gets the most common of the repeated
lines, up to a fixed number. Only documents that lose other lines are shuffled, to
join them with those lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchspark.llm.batches import folded, free_name, likely_in, small_batches, utf8, with_computed
from pitchspark.session import cut_lineage

SPACE = b" \t\n\v\f\r"
SEGMENT_BITS = 1 << 20


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """What lines are compared by, or None for a line too short to count."""
    key = line.strip(SPACE)
    if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars):
        return None
    return xxhash.xxh3_128_digest(key)


def document_keys(text: bytes, min_chars: int) -> set[bytes]:
    keys = {line_key(line, min_chars) for line in text.lower().split(b"\n")}
    keys.discard(None)
    return keys


def filter_bits(keys: list[bytes], size: int) -> np.ndarray:
    """The two bits of each key in a filter of ``size`` bits: an array of (keys, 2)."""
    return np.frombuffer(b"".join(keys), "<u8").reshape(-1, 2) % np.uint64(size)


def seen_twice(docs: DataFrame, text: str, min_chars: int, size: int) -> np.ndarray:
    """The packed bits of the filter of line hashes seen in two documents or more.

    Tasks send the bits that their lines set, one segment of the filter at a
    time; each segment is merged as a stream, so memory stays at one segment.
    """

    def bits_set(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 0):
            keys = [key for value in batch.column(0).to_pylist() for key in document_keys(value, min_chars)]
            if not keys:
                continue
            bits = np.sort(filter_bits(keys, size).ravel())
            segments = np.unique(bits // SEGMENT_BITS)
            ends = np.searchsorted(bits, (segments + np.uint64(1)) * np.uint64(SEGMENT_BITS))
            parts = np.split((bits % SEGMENT_BITS).astype("<u4"), ends[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(segments.astype(np.int32)), pa.array([part.tobytes() for part in parts], pa.binary())],
                names=["segment", "bits"],
            )

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment, once, twice = None, None, None

        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([segment], pa.int32()), pa.array([np.packbits(twice).tobytes()], pa.binary())],
                names=["segment", "bits"],
            )

        for batch in batches:
            for at, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if at != segment:
                    if segment is not None:
                        yield result()
                    segment, once, twice = at, np.zeros(SEGMENT_BITS, bool), np.zeros(SEGMENT_BITS, bool)
                bits = np.frombuffer(value, "<u4")
                twice[bits[1:][bits[1:] == bits[:-1]]] = True
                twice[bits[once[bits]]] = True
                once[bits] = True
        if segment is not None:
            yield result()

    schema = "segment int, bits binary"
    rows = (
        docs.select(utf8(text))
        .mapInArrow(bits_set, schema)
        .repartition("segment")
        .sortWithinPartitions("segment")
        .mapInArrow(merged, schema)
        .collect()
    )
    packed = np.zeros(size // 8, np.uint8)
    for row in rows:
        at = row["segment"] * SEGMENT_BITS // 8
        packed[at : at + SEGMENT_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return packed


def common_from(repeated: DataFrame, most: int) -> tuple[int, bool]:
    """The least number of ``documents`` that ``most`` of the lines or fewer reach, and whether all lines reach it."""
    least, lines = 1 << 62, 0
    for row in repeated.groupBy("documents").agg(F.count(F.lit(1)).alias("lines")).orderBy(F.desc("documents")).collect():
        lines += row.lines
        if lines > most:
            return least, False
        least = row.documents
    return least, True


def drop_repeated_lines(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    min_chars: int = 40,
    min_documents: int = 5,
    filter_size: int = 1 << 28,
    common_lines: int = 1 << 17,
) -> DataFrame:
    """``docs`` without the lines that ``min_documents`` documents or more hold, plus ``n_lines`` and ``n_dropped``.

    Lines are compared without white space at their ends and with A-Z in lower
    case; shorter ones than ``min_chars`` code points always stay. The document
    with the largest id among those that hold a repeated line keeps it, in all
    its places. ``filter_size`` is the size of each filter in bits, a multiple
    of 2**20: with more lines than it can tell apart, more lines are shuffled,
    and the result is the same.

    A null or empty text is one empty line and becomes an empty text. Each row
    counts as a document; rows that share the largest id all keep the line, and
    rows without an id lose none. Other columns pass through; those named
    ``n_lines`` or ``n_dropped`` are replaced.
    """
    twice = docs.sparkSession.sparkContext.broadcast(folded(seen_twice(docs, text, min_chars, filter_size)))

    def suspected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            keys, owners = [], []
            for owner, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = document_keys(value, min_chars)
                keys.extend(found)
                owners.extend([owner] * len(found))
            if not keys:
                continue
            bits = filter_bits(keys, 8 * len(twice.value))
            hit = ((twice.value[bits >> np.uint64(3)] >> (7 - (bits & np.uint64(7))).astype(np.uint8)) & 1).all(axis=1)
            at = np.flatnonzero(hit)
            yield pa.RecordBatch.from_arrays(
                [pa.array([keys[i] for i in at], pa.binary()), pa.array([owners[i] for i in at], pa.int64())],
                names=["line", "owner"],
            )

    suspects = cut_lineage(
        docs.select(F.col(doc_id).cast("long").alias("owner"), utf8(text)).mapInArrow(suspected, "line binary, owner long")
    )
    repeated = cut_lineage(
        suspects.groupBy("line")
        .agg(F.count(F.lit(1)).alias("documents"), F.max("owner").alias("keeper"))
        .where((F.col("documents") >= min_documents) & F.col("keeper").isNotNull())
    )
    least, complete = common_from(repeated, common_lines)
    common = docs.sparkSession.sparkContext.broadcast(repeated.where(F.col("documents") >= least).select("line", "keeper").toArrow())
    keepers: dict[bytes, int] = {}  # a task fills its own copy
    owner, lines = F.col(doc_id).cast("long"), free_name(docs, "lines")
    joined = docs.withColumn(lines, F.lit(None).cast("array<binary>"))
    if not complete:
        loser = free_name(docs, "loser")
        losses = cut_lineage(
            suspects.join(repeated.where(F.col("documents") < least), "line")
            .where(F.col("owner") < F.col("keeper"))
            .groupBy(F.col("owner").alias(loser))
            .agg(F.collect_set("line").alias(lines))
        )
        loses = likely_in(losses, loser, owner)
        joined = joined.where(~loses).union(docs.where(loses).join(losses, owner == F.col(loser), "left").drop(loser))

    def without_lines(texts: pa.Array, lost: pa.Array, owners: pa.Array) -> list[pa.Array]:
        if not keepers:
            keepers.update(zip(*(column.to_pylist() for column in common.value.columns)))
        kept, counts, dropped = [], [], []
        for value, keys, owner in zip(texts.to_pylist(), lost.to_pylist(), owners.to_pylist()):
            lines = value.split(b"\n")
            total = len(lines)
            if owner is not None:
                keys = set(keys or ())
                found = [line_key(line, min_chars) for line in value.lower().split(b"\n")]
                lines = [line for line, key in zip(lines, found) if key not in keys and keepers.get(key, owner) <= owner]
            kept.append(b"\n".join(lines) if len(lines) < total else value)
            counts.append(total)
            dropped.append(total - len(lines))
        return [pa.array(kept, pa.binary()).view(pa.string()), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())]

    cleaned = with_computed(
        joined, text, without_lines, f"`{text}` string, n_lines long, n_dropped long", [F.col(lines), owner], drop=[lines]
    )
    return cleaned.select(*docs.columns, *[name for name in ("n_lines", "n_dropped") if name not in docs.columns])
