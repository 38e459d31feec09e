"""Quality rules for documents: simple counts, and the perplexity of their spelling and of their words in order.

A modified Kneser-Ney model of the characters inside words is counted by Spark
over all documents, one model for each language. It is kept as sorted arrays of
hashes, so a lookup is a binary search. Documents whose words are much harder or
much easier to predict than their language's are rejected, and so are those
whose words are much less likely to follow each other.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchspark.llm.batches import MULTIPLIER, small_batches, utf8, window_hashes, with_computed, word_hashes
from pitchspark.llm.chunks import distinct_chunks
from pitchspark.llm.word_order import classes_of, fit_word_order, half_of, pairs_of
from pitchspark.session import cut_lineage

SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
ORDER = 4
LETTERS = np.array([chr(code).isalnum() for code in range(128)] + [True], np.int64)
#: Distinct words of a language that a task counts before it hands on the counts.
COUNTED_WORDS = 50_000


def characters(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words, each between a space and a line feed, and every one's place in its word."""
    joined = (b" " + b"\n ".join(words) + b"\n").decode("utf-8", "replace") if words else ""
    codes = np.frombuffer(joined.encode("utf-32-le", "replace"), "<u4")
    starts = np.flatnonzero(codes == 0x20)
    return codes, np.arange(len(codes)) - np.repeat(starts, np.diff(np.append(starts, len(codes))))


def suffix_keys(codes: np.ndarray) -> list[np.ndarray]:
    """For n = 0 to ORDER, a key of the n characters that end at each place (of the whole array, whatever the words)."""
    keys, key = [np.zeros(len(codes), np.uint64)], np.zeros(len(codes), np.uint64)
    for n in range(1, ORDER + 1):
        key = key.copy()
        key[n - 1 :] = (key[n - 1 :] ^ codes[: len(codes) - n + 1].astype(np.uint64) + np.uint64(n)) * MULTIPLIER
        key ^= key >> np.uint64(31)
        keys.append(key)
    return keys


def laid_out(grams: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The code points of all grams in a row, every one's place in its gram, and where each gram ends."""
    sizes = np.fromiter(map(len, grams), np.int64, len(grams))
    ends = np.cumsum(sizes)
    codes = np.frombuffer("".join(grams).encode("utf-32-le", "replace"), "<u4")
    return codes, np.arange(len(codes)) - np.repeat(ends - sizes, sizes), ends - 1


def gram_keys(grams: list[str]) -> np.ndarray:
    codes, place, ends = laid_out(grams)
    sizes = place[ends] + 1
    return np.choose(sizes - 1, [key[ends] for key in suffix_keys(codes)[1:]]) if len(grams) else np.empty(0, np.uint64)


def count_grams(docs: DataFrame, text: str, language: str) -> DataFrame:
    """``language``, ``gram``, ``count``: for each character of each word, the longest gram of up to ORDER characters that ends there."""

    def grams_of(lang: str, counts: Counter) -> pa.RecordBatch:
        words = list(counts)
        codes, place = characters(words)
        weights = np.fromiter(counts.values(), np.int64, len(words))[np.cumsum(codes == 0x20) - 1]
        keys, sizes = suffix_keys(codes), np.minimum(place + 1, ORDER)
        chosen = np.choose(sizes - 1, keys[1:])
        at = np.flatnonzero(place > 0)
        _, first, group = np.unique(chosen[at], return_index=True, return_inverse=True)
        joined = codes.tobytes().decode("utf-32-le")
        grams = [joined[i + 1 - n : i + 1] for i, n in zip(at[first].tolist(), sizes[at[first]].tolist())]
        totals = np.bincount(group, weights[at]).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams, pa.string()), pa.array(totals)], names=["language", "gram", "count"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, Counter] = {}
        for batch in small_batches(batches, 1):
            for lang, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = waiting.setdefault(lang, Counter())
                words.update(value.split())
                if len(words) > COUNTED_WORDS:
                    yield grams_of(lang, waiting.pop(lang))
        for lang, words in waiting.items():
            if words:
                yield grams_of(lang, words)

    partial = docs.select(F.coalesce(F.col(language), F.lit("")), utf8(text)).mapInArrow(count, "language string, gram string, count long")
    return partial.groupBy("language", "gram").agg(F.sum("count").alias("count"))


def kneser_ney(grams: DataFrame) -> DataFrame:
    """``language``, ``gram``, ``share`` and ``backoff`` of every gram of every order.

    ``share`` is the discounted share of the gram in its context, and
    ``backoff`` the weight that its context gives to the next lower order.
    Grams below the highest order count by the characters seen before them,
    except those that begin a word.
    """
    level = grams.where(F.length("gram") == ORDER).select("language", "gram", "count")
    levels = [level]
    for n in range(ORDER - 1, 0, -1):
        shorter = level.groupBy("language", F.substring("gram", 2, n).alias("gram")).agg(F.count(F.lit(1)).alias("count"))
        level = shorter.union(grams.where(F.length("gram") == n).select("language", "gram", "count"))
        levels.append(level)
    counted = levels[0]
    for other in levels[1:]:
        counted = counted.union(other)
    counted = counted.withColumn("order", F.length("gram"))
    number = lambda k: F.count_if(F.col("count") == k).cast("double")
    seen = counted.groupBy("language", "order").agg(*[number(k).alias(f"n{k}") for k in (1, 2, 3, 4)])
    once = F.try_divide(F.col("n1"), F.col("n1") + 2 * F.col("n2"))
    discount = lambda k: F.greatest(
        F.lit(0.0), F.coalesce(k - (k + 1) * once * F.try_divide(F.col(f"n{k + 1}"), F.col(f"n{k}")), F.lit(0.5 * k))
    )
    discounts = seen.select("language", "order", *[discount(k).alias(f"d{k}") for k in (1, 2, 3)])
    cut = F.when(F.col("count") == 1, F.col("d1")).when(F.col("count") == 2, F.col("d2")).otherwise(F.col("d3"))
    priced = (
        counted.join(discounts, ["language", "order"])
        .withColumn("cut", F.least(cut, F.col("count").cast("double")))
        .withColumn("context", F.expr("left(gram, order - 1)"))
    )
    contexts = priced.groupBy("language", "context").agg(F.sum("count").alias("total"), (F.sum("cut") / F.sum("count")).alias("backoff"))
    return priced.join(contexts, ["language", "context"]).select(
        "language", "gram", ((F.col("count") - F.col("cut")) / F.col("total")).alias("share"), "backoff"
    )


@dataclass
class HashArray:
    """Values of sorted 64-bit hashes. ``starts`` tells where the hashes with each beginning stand, so few are compared."""

    keys: np.ndarray
    values: np.ndarray
    starts: np.ndarray
    shift: np.uint64
    steps: int

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> HashArray:
        order = np.argsort(keys)
        keys = keys[order]
        bits = len(keys).bit_length() + 1
        shift = np.uint64(64 - bits)
        starts = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << shift)
        steps = int(np.diff(np.append(starts, len(keys))).max())
        return cls(np.append(keys, np.uint64(2**64 - 1)), np.append(values[order], 0.0), starts, shift, steps)

    def get(self, wanted: np.ndarray, default: float) -> np.ndarray:
        at = self.starts[wanted >> self.shift]
        for _ in range(self.steps):
            at += self.keys[at] < wanted
        return np.where(self.keys[at] == wanted, self.values[at], default)


@dataclass
class SpellingModel:
    """The chances of grams and the back-off weights of contexts.

    A gram's chance is that of its last character after the others. One that was
    never counted has the chance of the longest shorter gram that was, times the
    weights of the contexts left out. ``entropy`` is the loss of the words it was counted from, per letter. Signs add
    to a text's loss but not to its letters, so a text full of them stands out.
    """

    chances: HashArray
    backoffs: HashArray
    characters: int
    entropy: float = 0.0

    def losses(self, codes: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The negative log-likelihood of each character but the first ones, given those before it."""
        keys, sizes = suffix_keys(codes), np.minimum(place + 1, ORDER)
        chance = np.where(place > 0, self.chances.get(np.choose(sizes, keys), 0.0), 1.0)
        at = np.flatnonzero(chance == 0)
        weight, n = np.ones(len(at)), sizes[at]
        while len(at):
            weight *= self.backoffs.get(np.choose(n - 1, [key[at - 1] for key in keys]), 1.0)
            n -= 1
            shorter = np.where(n > 0, self.chances.get(np.choose(n, [key[at] for key in keys]), 0.0), 1.0 / (self.characters + 1))
            chance[at] = weight * shorter
            unknown = shorter == 0
            at, weight, n = at[unknown], weight[unknown], n[unknown]
        return -np.log(chance)

    def word_losses(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The loss and the number of letters of each word."""
        codes, place = characters(words)
        starts = np.flatnonzero(place == 0)
        return np.add.reduceat(self.losses(codes, place), starts), np.add.reduceat(is_letter(codes), starts)


def all_chances(grams: np.ndarray, endings: np.ndarray, share: np.ndarray, backoff: np.ndarray, characters: int) -> np.ndarray:
    """The chance of every gram: its own share, and the chance of its ending (the gram without its first character) by the weight of its context."""
    order = np.argsort(grams)
    shorter = np.where(endings == 0, len(grams), order[np.searchsorted(grams, endings, sorter=order) % len(grams)])
    chances = np.full(len(grams) + 1, 1.0 / (characters + 1))
    for _ in range(ORDER):  # each step settles the grams that are one character longer
        chances[:-1] = share + backoff * chances[shorter]
    return chances[:-1]


def is_letter(codes: np.ndarray) -> np.ndarray:
    """1 for ASCII letters and digits and for all characters beyond ASCII, else 0."""
    return LETTERS[np.minimum(codes, 128)]


def fit_spelling(docs: DataFrame, text: str = "text", language: str = "lang") -> dict[str, SpellingModel]:
    """One model per language from the words of all documents; a null language is the language "".

    A model has an entry for each distinct sequence of up to ORDER characters
    inside words. Their number follows the alphabet, not the documents, and only
    their keys and numbers reach the driver.
    """

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = batch.column(1).to_pylist()
            inner = np.array([len(gram) > 1 for gram in grams], bool)
            contexts, endings = np.zeros((2, len(grams)), np.uint64)
            contexts[inner] = gram_keys([gram[:-1] for gram in grams if len(gram) > 1])
            endings[inner] = gram_keys([gram[1:] for gram in grams if len(gram) > 1])
            keys = [pa.array(column.view(np.int64)) for column in (gram_keys(grams), contexts, endings)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *keys, *batch.columns[2:]], names=names)

    counted = cut_lineage(count_grams(docs, text, language))
    names = ["language", "gram", "context", "ending", "share", "backoff"]
    table = kneser_ney(counted).mapInArrow(keyed, "language string, gram long, context long, ending long, share double, backoff double").toArrow()
    models = {}
    for name in pc.unique(table["language"]).to_pylist():
        rows = table.filter(pc.equal(table["language"], name))
        grams, contexts, endings = (rows[column].to_numpy().view(np.uint64) for column in ("gram", "context", "ending"))
        share, backoff = rows["share"].to_numpy(), rows["backoff"].to_numpy()
        distinct, first = np.unique(contexts, return_index=True)
        characters = int((contexts == 0).sum())
        models[name] = SpellingModel(HashArray.of(grams, all_chances(grams, endings, share, backoff, characters)), HashArray.of(distinct, backoff[first]), characters)

    shared = docs.sparkSession.sparkContext.broadcast(models)

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            languages = np.array(batch.column(0).to_pylist(), object)
            for name in set(languages):
                own = np.flatnonzero(languages == name)
                codes, place, ends = laid_out(batch.column(1).take(pa.array(own)).to_pylist())
                times = batch.column(2).to_numpy()[own]
                rows.append((name, (shared.value[name].losses(codes, place)[ends] * times).sum(), int((is_letter(codes[ends]) * times).sum())))
            kinds = [pa.string(), pa.float64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=["language", "loss", "letters"])

    sums = counted.mapInArrow(weighed, "language string, loss double, letters long").groupBy("language").agg(F.sum("loss"), F.sum("letters"))
    for name, loss, letters in sums.collect():
        models[name].entropy = loss / max(1, letters)
    shared.destroy()  # its copies would stay on every executor's disk
    return models


def repeated_words(hashes: np.ndarray) -> int:
    """The words that stand in a three-word window which the text has more than once; ``hashes`` are its words'."""
    windows = window_hashes(hashes, (0, 1, 2))
    if not len(windows):
        return 0
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    covered = np.zeros(len(hashes), bool)
    again = order[np.append(same, False) | np.append(False, same)]
    for offset in range(3):
        covered[again + offset] = True
    return int(covered.sum())


def count_text(text: bytes, hashes: np.ndarray) -> tuple[int, int, int, int, int]:
    lines = [line for line in text.split(b"\n") if line.strip(SPACE)]
    return (
        len(hashes),
        len(text.translate(None, SPACE).decode("utf-8", "replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(hashes),
    )


def judge_quality(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    min_words: int = 50,
    max_repeated: float = 0.5,
    lower: float = -0.4,
    upper: float = 0.4,
    word_upper: float = 2.0,
    drop: tuple[str, ...] = (),
) -> DataFrame:
    """``docs`` with counts of each whole text, ``excess_loss``, ``word_excess_loss``, ``base_failed`` and ``kept``.

    The counts are ``n_words``, ``word_chars``, ``n_symbols`` (``#*$%&|<>``),
    ``n_dup_lines`` and ``n_repeat_words``. A document fails the base rules with
    fewer than ``min_words`` words, or with more than ``max_repeated`` of them in
    repeated three-word windows. ``excess_loss`` is the logarithm of the
    document's perplexity per letter over that of its language; outside
    ``lower`` to ``upper`` the document is rejected. ``word_excess_loss`` is the
    same per word for a model of word classes in order; above ``word_upper`` the
    document is rejected. It has no lower bound, which near copies would fall below.

    A null or empty text has no words and fails. Documents without a language
    are one language of their own. Other columns pass through, except those in
    ``drop``; those named like an output are replaced.
    """
    models = docs.sparkSession.sparkContext.broadcast(fit_spelling(docs, text, language))
    orders = docs.sparkSession.sparkContext.broadcast(fit_word_order(docs, text, language))

    def judge(texts: pa.Array, languages: pa.Array) -> list[pa.Array]:
        rows: list[tuple] = [()] * len(texts)
        names = np.array(languages.to_pylist(), object)
        for name in set(names):
            own = np.flatnonzero(names == name)
            values = texts.take(pa.array(own))
            borders, numbers, words = distinct_chunks(values)
            if b"" in words:  # what an empty text is split into
                numbers_of_words = np.flatnonzero(numbers != words.index(b""))
                borders, numbers = np.searchsorted(numbers_of_words, borders), numbers[numbers_of_words]
            found = np.empty((0, 3))
            if len(numbers):  # a language may have empty texts alone
                halves = np.repeat([half_of(value) for value in values.to_pylist()], np.diff(borders))
                order = orders.value[name].losses[halves, pairs_of(classes_of(words)[numbers], borders)]
                loss, letters = models.value[name].word_losses(words)
                found = np.column_stack([loss[numbers], letters[numbers], order])
            totals = np.concatenate([np.zeros((1, 3)), np.cumsum(found, axis=0)])[borders]
            hashes = word_hashes(words)[numbers]
            for at, value, start, end, (loss, letters, order) in zip(own, values.to_pylist(), borders, borders[1:], np.diff(totals, axis=0)):
                excess = loss / max(1, letters) - models.value[name].entropy if end > start else None
                word_excess = order / (end - start) - orders.value[name].usual if end > start else None
                rows[at] = (*count_text(value, hashes[start:end]), excess, word_excess)
        kinds = [pa.int64()] * 5 + [pa.float64()] * 2
        return [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [()] * 7, kinds)]

    outputs = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, excess_loss double, word_excess_loss double"
    languages = F.coalesce(F.col(f"`{language}`").cast("string"), F.lit(""))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return (
        with_computed(docs, text, judge, outputs, [languages], drop)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & F.col("excess_loss").between(lower, upper) & (F.col("word_excess_loss") <= word_upper))
    )

