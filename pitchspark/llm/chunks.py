"""Token ids of texts, put together from remembered ids of their chunks.

Tokenizers that drop white space treat what stands between ASCII white space on
its own, so each distinct chunk of a batch is encoded once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def distinct_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """The distinct chunks of UTF-8 texts, the number of each chunk in order, and where each text begins and ends among them."""
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts.cast(pa.binary()).view(pa.string())))
    chunks = split.flatten().dictionary_encode()
    return split.offsets.to_numpy() - split.offsets[0].as_py(), chunks.indices.to_numpy(), chunks.dictionary.view(pa.binary()).to_pylist()


class ChunkCache:
    """Ids of texts, as 32-bit integers.

    ``encode_chunks`` gives the ids of each of a list of chunks. Up to
    ``max_chunks`` of them are remembered in each of two generations: when the
    younger one is full it replaces the older, so chunks in use stay known.
    """

    def __init__(self, encode_chunks: Callable[[list[bytes]], list[bytes]], max_chunks: int):
        self.encode_chunks = encode_chunks
        self.max_chunks = max_chunks
        self.young: dict[bytes, bytes] = {}
        self.old: dict[bytes, bytes] = {}

    def ids_of(self, chunks: list[bytes]) -> list[bytes]:
        """The ids of distinct chunks."""
        if len(self.young) > self.max_chunks:
            self.old, self.young = self.young, {}
        found = list(map(self.young.get, chunks))
        missing = [at for at, ids in enumerate(found) if ids is None]
        again = {at: ids for at in missing if (ids := self.old.get(chunks[at])) is not None}
        new = [at for at in missing if at not in again]
        again.update(zip(new, self.encode_chunks([chunks[at] for at in new])))
        for at, ids in again.items():
            found[at] = self.young[chunks[at]] = ids
        return found

    def forget(self) -> None:
        self.young, self.old = {}, {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each of an array of UTF-8 texts."""
        borders, numbers, chunks = distinct_chunks(texts)
        encoded = self.ids_of(chunks)
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        starts = np.concatenate([[0], np.cumsum(sizes)])
        known = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(np.frombuffer(b"".join(encoded), "<i4")))
        ends = np.concatenate([[0], np.cumsum(sizes[numbers])])
        return pa.ListArray.from_arrays(pa.array(ends[borders].astype(np.int32)), known.take(pa.array(numbers)).flatten())
