"""Near duplicates: documents whose sets of word shingles have a Jaccard similarity above a threshold.

The shingles of a document are hashed into parts of a sketch. Two linked sets
differ in so few shingles that at least one part must be the same in both, so
documents are joined on whole parts, within bands of set sizes. Among those, the
Hamming distance of two parity sketches can't exceed the number of shingles in
only one of the sets, which rules out most false candidates. The rest are
verified on their texts. No step lists all pairs of a group: groups are joined
by one link per document, and only documents still apart are compared further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchspark.llm.batches import MULTIPLIER, likely_matches, small_batches, utf8, window_hashes, word_hashes
from pitchspark.llm.components import connected_components
from pitchspark.session import cut_lineage

LEAST_SKETCH_BITS = 1024
BAND = 1.5
#: Members of a group that are compared with each other in one piece.
CELL = 4096


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles; a shorter text is one shingle, one without words none."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(window_hashes(word_hashes(words), range(min(size, len(words)))))


def most_apart(sizes: np.ndarray | int, percent: int) -> np.ndarray | int:
    """How many shingles can be in only one of two linked sets that have ``sizes`` shingles together."""
    return sizes * (100 - percent) // (100 + percent)


def band_of(size: int) -> int:
    return int(np.floor(np.log(size) / np.log(BAND) + 1e-9))


def part_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The keys by which a set is joined: whole parts of its sketch, for each band where it may have a partner.

    A band is that of the smaller set. It has a quarter more parts than two
    linked sets need to share one, so each set may leave out as many of its
    emptiest parts as there are spare ones; both keep the fuller shared parts.
    """
    count, keys = len(shingles), []
    for band in range(band_of(max(1, -(-count * percent // 100))), band_of(count) + 1):
        largest = int(np.ceil(BAND ** (band + 1))) - 1
        apart = most_apart(largest + largest * 100 // percent, percent)
        spare = (apart + 1) // 4
        parts = apart + 1 + spare
        part = (shingles >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        sizes = np.bincount(part.astype(np.int64), minlength=parts)
        fewest = int(np.searchsorted(np.cumsum(np.bincount(sizes)), spare, side="right"))
        starts = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
        content = np.zeros(parts, np.uint64)
        content[part[starts].astype(np.int64)] = np.bitwise_xor.reduceat(shingles * MULTIPLIER, starts)
        chosen = np.flatnonzero(sizes >= fewest)
        key = (content[chosen] ^ (chosen.astype(np.uint64) + np.uint64(band << 32))) * MULTIPLIER
        keys.append(key ^ key >> np.uint64(32))
    return np.concatenate(keys)


def parity_sketch(shingles: np.ndarray) -> bytes:
    """A bit per hash value: whether an odd number of shingles have it. There are at least two bits for each shingle."""
    bits = max(LEAST_SKETCH_BITS, 1 << (2 * len(shingles) - 1).bit_length())
    return np.packbits(np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).tobytes()


def same_width(sketches: list[bytes]) -> np.ndarray:
    """Sketches as rows of 64-bit words; wider ones are folded to the width of the narrowest."""
    width = min(map(len, sketches))
    folded = [
        sketch if len(sketch) == width else np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint8).reshape(-1, width)).tobytes()
        for sketch in sketches
    ]
    return np.frombuffer(b"".join(folded), "<u8").reshape(len(sketches), -1)


def sketch_documents(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``doc``, ``size``, ``node`` (a hash of the set; null if empty), and ``sketch`` and ``keys`` once per task and set, in a row with an id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in small_batches(batches, 1):
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                shingles = shingle_set(text, shingle_words)
                node = xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63) if len(shingles) else None
                if doc is None or node is None or node in seen:
                    rows.append((len(shingles), node, None, None))
                else:
                    seen.add(node)
                    rows.append((len(shingles), node, parity_sketch(shingles), part_keys(shingles, percent).view(np.int64)))
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
            computed = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)] if rows else [pa.array([], kind) for kind in kinds]
            yield pa.RecordBatch.from_arrays([batch.column(0), *computed], names=["doc", "size", "node", "sketch", "keys"])

    return docs.mapInArrow(run, "doc long, size long, node long, sketch binary, keys array<long>")


def shared_keys(sketched: DataFrame) -> DataFrame:
    """``key``, ``node`` and ``members`` (their number) for the keys that two nodes or more have, one key for each group of nodes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.empty((2, 0), np.int64)
        known = None  # the key of the last row if that row has been handed on
        for batch in batches:
            rows = np.concatenate([last, np.stack([column.to_numpy() for column in batch.columns])], axis=1)
            rows = rows[:, np.append(True, (rows[:, 1:] != rows[:, :-1]).any(axis=0))] if rows.shape[1] else rows
            if not rows.shape[1]:
                continue
            keys = rows[0]
            same = keys[1:] == keys[:-1]
            shared = np.append(False, same) | np.append(same, False)
            if known is not None:
                shared[0] = False
                shared[1:] |= keys[1:] == known
            out = rows[:, shared]
            yield pa.RecordBatch.from_arrays([pa.array(out[0]), pa.array(out[1])], names=["key", "node"])
            known = keys[-1] if shared[-1] or (len(keys) == 1 and known is not None) else None
            last = rows[:, -1:]

    exploded = sketched.where("keys is not null").select(F.explode("keys").alias("key"), "node")
    shared = cut_lineage(exploded.repartition("key").sortWithinPartitions("key", "node").mapInArrow(run, "key long, node long"))
    groups = shared.groupBy("key").agg(F.count(F.lit(1)).alias("members"), F.bit_xor(F.xxhash64("node")).alias("group"))
    return shared.join(groups.groupBy("members", "group").agg(F.min("key").alias("key")).drop("group"), "key")


def compare_groups(groups: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs of nodes that share a key, are in different components, and whose sketches allow a link.

    ``groups`` has ``key``, ``members``, ``node``, ``doc``, ``size``, ``sketch``
    and ``component``. A pair is told by its components ``a`` and ``b`` and its
    documents ``doc_a`` and ``doc_b``. With ``nearest``, a node is paired with
    its nearest predecessor alone. Large groups are cut into cells that hold
    every pair of members once.
    """
    slices = F.ceil(F.col("members") / CELL).cast("int")
    cells = groups.withColumn("slice", F.pmod(F.col("node"), slices).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), slices - 1)))
    cells = cells.select(
        "key", F.least("slice", "other").alias("low"), F.greatest("slice", "other").alias("high"), "slice", "doc", "size", "component", "sketch"
    )

    def pairs(low: int, high: int, members: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
        members.sort(key=lambda member: member[:2])
        part, _, size, component = (np.array(column) for column in list(zip(*members))[:4])
        sketches = same_width([member[4] for member in members])
        first, second = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for at in range(1, len(members)):
            allowed = component[:at] != component[at]
            if low != high:
                allowed &= part[:at] != part[at]
            before = np.flatnonzero(allowed)
            apart = np.bitwise_count(sketches[before] ^ sketches[at]).sum(axis=1, dtype=np.int64)
            apart = np.maximum(apart, np.abs(size[before] - size[at]))
            close = apart <= most_apart(size[before] + size[at], percent)
            found = before[close]
            if nearest and len(found):
                found = found[[apart[close].argmin()]]
            first.append(found)
            second.append(np.full(len(found), at))
        return np.concatenate(first), np.concatenate(second)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, members = None, []

        def result() -> pa.RecordBatch:
            first, second = pairs(*cell[1:], members)
            sides = [(members[i], members[j]) for i, j in zip(first.tolist(), second.tolist())]
            columns = list(zip(*[(one[3], other[3], one[1], other[1]) for one, other in sides])) or [()] * 4
            return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names=["a", "b", "doc_a", "doc_b"])

        for batch in batches:
            for key, low, high, *member in zip(*(column.to_pylist() for column in batch.columns)):
                if (key, low, high) != cell:
                    if len(members) > 1:
                        yield result()
                    cell, members = (key, low, high), []
                members.append(tuple(member))
        if len(members) > 1:
            yield result()

    sorted_cells = cells.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    return sorted_cells.mapInArrow(run, "a long, b long, doc_a long, doc_b long").distinct()


def verified(pairs: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``a`` and ``b`` of those pairs whose documents have the similarity."""
    pairs = cut_lineage(pairs)
    texts = likely_matches(docs, "doc", pairs.select(F.explode(F.array("doc_a", "doc_b")).alias("doc")), "doc")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for first, second in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                one, other = shingle_set(first, shingle_words), shingle_set(second, shingle_words)
                both = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(100 * both >= percent * (len(one) + len(other) - both))
            yield batch.filter(pa.array(linked, pa.bool_())).select([0, 1])

    first = pairs.join(texts, F.col("doc_a") == F.col("doc")).select("a", "b", "doc_b", F.col("text").alias("text_a"))
    both = first.join(texts, F.col("doc_b") == F.col("doc")).select("a", "b", "text_a", "text")
    return both.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links reach from it.

    Words are split at ASCII white space, with A-Z in lower case. A document's
    set holds its distinct runs of ``shingle_words`` words, or all its words as
    one if it has fewer. Two documents are linked if their sets have at least
    ``percent`` hundredths of their union in common.

    A null text or one without words has an empty set and is linked with
    nothing. Equal sets are one node, known by a 64-bit hash. Ids should be
    unique: where rows with different texts share one, a link of one of them
    counts for the others too. A row without an id is linked with nothing and
    has no component. Other columns are not read.
    """
    read = docs.select(F.col(doc_id).cast("long").alias("doc"), utf8(text).alias("text"))
    named = read.where("doc is not null")
    sketched = cut_lineage(sketch_documents(read, shingle_words, percent))
    nodes = sketched.where("node is not null and doc is not null").groupBy("node").agg(
        F.min("doc").alias("doc"), F.max("size").alias("size"), F.max("sketch").alias("sketch")
    )
    shared = cut_lineage(shared_keys(sketched.where("doc is not null")))

    # One link for each document joins most of what belongs together.
    first = shared.join(nodes, "node").withColumn("component", F.col("node"))
    joined = cut_lineage(connected_components(verified(compare_groups(first, percent, nearest=True), named, shingle_words, percent)))

    # The groups then show which documents are still apart, and all pairs among those are settled.
    placed = shared.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least != most").select("key")
    rest = placed.join(mixed, "key").join(nodes, "node")
    more = connected_components(verified(compare_groups(rest, percent, nearest=False), named, shingle_words, percent))

    members = sketched.select("doc", "size", "node").join(joined, "node", "left").withColumn("part", F.coalesce("component", "node")).drop("component")
    members = members.join(more.withColumnRenamed("node", "part"), "part", "left").withColumn("component", F.coalesce("component", "part"))
    smallest = members.where("component is not null").groupBy("component").agg(F.min("doc").alias("smallest"))
    return members.join(smallest, "component", "left").select(
        F.col("doc").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.when(F.col("doc").isNotNull(), F.coalesce("smallest", "doc")).alias("component_id"),
    )
