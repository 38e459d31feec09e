"""Byte-pair encoding and decoding with the vocabulary file of a public tokenizer.

A word's symbols form a doubly linked list. A priority queue holds the rank of
every adjacent pair that can merge; an entry whose pair has changed since it was
queued is skipped. Decoding joins the vocabulary strings of the ids.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from pitchspark.llm.batches import with_computed
from pitchspark.llm.chunks import ChunkCache

#: Distinct chunks that a Python worker remembers in each generation, and half the words; a million take about 200 MB.
REMEMBERED = 500_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in vocabularies of byte-level tokenizers.

    Printable bytes of Latin-1 stand for themselves; the others take the code
    points from 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


class RememberedWords(dict):
    """The ids of each distinct word, as 32-bit integers, found on first use."""

    def __init__(self, encode: Callable[[bytes], list[int]]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = array("i", self.encode(word.encode())).tobytes()
        return ids


class BytePairEncoder:
    """Encoder and decoder for a vocabulary of lower-case words with a word-end suffix.

    ``definition`` is the JSON text of the tokenizer file. It must normalise by
    NFC, white space and lower case, split by a pattern, and have no decoder.
    """

    def __init__(self, definition: str, remembered: int = REMEMBERED):
        self.max_words = 2 * remembered
        spec = json.loads(definition)
        model = spec["model"]
        steps = [step["type"] for step in spec["normalizer"]["normalizers"]]
        if steps != ["NFC", "Replace", "Lowercase"] or spec["decoder"] is not None or not model["end_of_word_suffix"]:
            raise ValueError("this tokenizer file needs another normaliser or decoder")
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.word_pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        vocabulary = model["vocab"]
        symbols = byte_symbols()
        self.inner = [vocabulary[symbol] for symbol in symbols]
        self.final = [vocabulary[symbol + model["end_of_word_suffix"]] for symbol in symbols]
        merges = [(vocabulary[left], vocabulary[right], vocabulary[left + right]) for left, right in model["merges"]]
        self.ranks = {left << 20 | right: rank for rank, (left, right, _) in enumerate(merges)}
        self.merged = [merged for _, _, merged in merges]
        strings = {i: string for string, i in [*vocabulary.items(), *self.special.items()]}
        self.words = RememberedWords(self.encode_word)
        self.strings = pa.array([strings.get(i) for i in range(max(strings) + 1)], pa.string())

    def encode_word(self, word: bytes) -> list[int]:
        """Merge the bytes of one word, lowest rank first and leftmost among equals."""
        rank_of, merged, push, pop = self.ranks.get, self.merged, heapq.heappush, heapq.heappop
        ids = [self.inner[byte] for byte in word]
        ids[-1] = self.final[word[-1]]
        count = len(ids)
        queue = []
        for at in range(count - 1):
            if (rank := rank_of(ids[at] << 20 | ids[at + 1])) is not None:
                queue.append(rank * count + at)
        heapq.heapify(queue)
        # Merged symbols, and the one that stands behind the last and before the first, are -1: no pair has it.
        ids.append(-1)
        after = list(range(1, count + 2))
        before = list(range(-1, count))
        while queue:
            rank, at = divmod(pop(queue), count)
            right = after[at]
            if rank_of(ids[at] << 20 | ids[right]) != rank:
                continue
            ids[at] = joined = merged[rank]
            ids[right] = -1
            after[at] = following = after[right]
            before[following] = at
            if (rank := rank_of(joined << 20 | ids[following])) is not None:
                push(queue, rank * count + at)
            previous = before[at]
            if (rank := rank_of(ids[previous] << 20 | joined)) is not None:
                push(queue, rank * count + previous)
        return [i for i in ids if i >= 0]

    def encode_chunk(self, chunk: str) -> bytes:
        """The ids, as 32-bit integers, of a text without the white space that separates chunks."""
        if "<|" in chunk:
            parts = self.special_pattern.split(chunk)
            if len(parts) > 1:
                return b"".join(
                    np.int32(self.special[part]).tobytes() if part in self.special else self.encode_chunk(part) for part in parts
                )
        if not chunk.isascii():
            chunk = unicodedata.normalize("NFC", chunk)
        lower = "".join(map(str.lower, chunk)) if "Σ" in chunk else chunk.lower()
        return b"".join([self.words[word] for word in self.word_pattern.findall(lower)])

    def encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        if len(self.words) > self.max_words:
            self.words.clear()
        return [self.encode_chunk(chunk.decode("utf-8", "replace")) for chunk in chunks]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The vocabulary strings of each list of ids, joined by spaces."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.strings.take(ids.values)), " ")


@lru_cache(maxsize=2)
def encoder_of(definition: str, remembered: int = REMEMBERED) -> tuple[BytePairEncoder, ChunkCache]:
    """One encoder and its chunk cache for each Python worker."""
    encoder = BytePairEncoder(definition, remembered)
    return encoder, ChunkCache(encoder.encode_chunks, remembered)


def read_definition(spark: SparkSession, tokenizer: str):
    """The tokenizer file as a broadcast text of a megabyte or two; executors need no copy of the file."""
    with open(tokenizer, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_and_decode(docs: DataFrame, tokenizer: str, text: str = "text", keep_words: bool = True, drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with ``ids`` (the token ids of the whole text) and ``decoded`` (the text that the ids give back).

    ``tokenizer`` is the path of a vocabulary file on the driver. A Python
    worker remembers words for its next tasks, unless ``keep_words`` is false,
    which leaves more memory to other work.

    A null or empty text has no ids and decodes to an empty text; strings of
    special tokens inside a text become those tokens. Other columns pass
    through, except those in ``drop``; those named ``ids`` or ``decoded`` are
    replaced.
    """
    definition = read_definition(docs.sparkSession, tokenizer)
    remembered = REMEMBERED if keep_words else REMEMBERED // 8

    def forget() -> None:
        if not keep_words:
            encoder, cache = encoder_of(definition.value, remembered)
            encoder.words.clear()
            cache.forget()

    def convert(texts: pa.Array) -> list[pa.Array]:
        encoder, cache = encoder_of(definition.value, remembered)
        ids = cache.encode(texts)
        return [ids, encoder.decode(ids)]

    return with_computed(docs, text, convert, "ids array<int>, decoded string", drop=drop, finish=forget)
