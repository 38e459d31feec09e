"""Lexical search, whitening and repeated passages against brute force on small rows that the tests make up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from pitchspark.llm import lexical_search, repeated_passages
from pitchspark.llm.fm_index import FmIndex
from pitchspark.llm.lexical_search import search
from pitchspark.llm.repeated_passages import drop_repeated_passages
from pitchspark.llm.whitening import eigenvalues_above, leading_eigenpairs, whiten

WORDS = "ka lo mi Su té 7 x-y don't".split()


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, top):
    """All scores, one document and item at a time."""
    counts = {doc: Counter(terms(text)) for doc, text in docs}
    total, filled = sum(c.total() for c in counts.values()), sum(1 for c in counts.values() if c)
    holders = Counter(term for c in counts.values() for term in c)
    rows = []
    for item, text in items:
        scores = []
        for doc, count in counts.items():
            length = 100 - 25 + (25 * count.total() * filled) // max(1, total)
            score = sum(
                math.floor(1000 * math.log((2 * filled + 2) / (2 * holders[term] + 1))) * ((1000000000 * count[term]) // (1000 * count[term] + 12 * length))
                for term in terms(text)
            )
            if score > 0:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return rows


def made_up_texts(seed, count, vocabulary=WORDS, longest=40):
    rng = random.Random(seed)
    return [" ".join(rng.choices(vocabulary, k=rng.randrange(longest))) for _ in range(count)]


@pytest.mark.parametrize("cells, block_bytes", [(1 << 21, 8 << 20), (7, 60)])
def test_search_equals_all_scores(spark, monkeypatch, cells, block_bytes):
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    texts = [*made_up_texts(1, 60, [*WORDS, *"abcdefghij"]), None, "", " \n", "ka " * 20_000, "ka lo", "ka lo"]
    docs = list(enumerate(texts))
    items = [(1, "ka a a B"), (2, None), (3, "unknown"), (4, "té 7 don't"), (None, "c d lo")]
    found = search(
        spark.createDataFrame([(*doc, "clash") for doc in docs], "doc_id long, text string, score string").repartition(5),
        spark.createDataFrame([*items, items[0]], "item_id long, text string"),
        top=7,
    )
    assert sorted(map(tuple, found.collect()), key=str) == sorted(ranked(docs, items, 7), key=str)


def test_search_without_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "ka")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert search(docs.limit(0), items).count() == 0
    assert search(docs, items.limit(0)).count() == 0
    assert search(docs.selectExpr("cast(null as long) doc_id", "text"), items).count() == 0


def test_counts_and_eigenpairs_equal_a_full_decomposition():
    rng = np.random.default_rng(3)
    turned, _ = np.linalg.qr(rng.standard_normal((12, 12)))
    for values in (np.arange(12) + 1.0, [9, 9, 9, 5, 5, 1, 1, 1, 0, 0, 0, 0], [1e6, 1e6 - 1e-3, 1, *[1e-3] * 9], [3, 2, *[0] * 10]):
        matrix = turned @ np.diag(np.array(values, float)) @ turned.T
        matrix = (matrix + matrix.T) / 2
        assert eigenvalues_above(matrix, 2.5) == sum(value > 2.5 for value in values)
        found, vectors = leading_eigenpairs(matrix, 4)
        expected = sorted((value for value in values if value > 0), reverse=True)[:4]
        np.testing.assert_allclose(found, expected, rtol=1e-9, atol=1e-14 * max(expected))
        np.testing.assert_allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-9)
        np.testing.assert_allclose(matrix @ vectors.T, vectors.T * found, atol=1e-8 * max(expected))
    assert eigenvalues_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((200, 6)) * [4, 3, 2, 1, 0.5, 0.2]).tolist()
    odd = [None, [], [1.0] * 5, [float("nan")] * 6, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("-inf")] * 6]
    rows = list(enumerate([*vectors, *vectors[:50], *[vectors[0]] * 30, *odd]))
    found = whiten(spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, embedding array<double>, n int").repartition(4)).toPandas()
    x = np.floor(256 * np.array([vector for _, vector in rows[:280]])).astype(int)
    fit = np.unique(x, axis=0)
    assert found["n"].unique().tolist() == [len(fit)] and found["identity_error"].max() < 1e-9
    table = found.pivot(index="vec_id", columns="component", values="whitened").sort_index()
    assert table.index.tolist() == list(range(280)) and table.columns.tolist() == [1, 2, 3, 4]
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (x - fit.mean(axis=0)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    np.testing.assert_allclose(np.abs(table.to_numpy()), np.abs(expected), atol=1e-7)
    np.testing.assert_allclose(found.groupby("component")["explained"].first(), values[::-1][:4] / values.sum())
    deviation = found.groupby("vec_id")["deviation"].first().tolist()
    assert deviation == [int(((len(fit) * row - fit.sum(axis=0)) ** 2).sum()) for row in x]


def test_vectors_without_variance_have_no_components(spark):
    docs = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)], "vec_id long, embedding array<float>")
    assert whiten(docs).count() == whiten(docs.where("vec_id = 3")).count() == whiten(docs.limit(0)).count() == 0
    one_way = docs.selectExpr("vec_id", "array(cast(vec_id as double), 0.0) embedding")
    assert sorted(map(tuple, whiten(one_way).select("vec_id", "component", "n").collect())) == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]


def test_index_finds_the_first_document_of_each_window():
    rng = np.random.default_rng(2)
    for least in (1, 2, 3, 7, 8):
        texts = [rng.integers(0, 3, rng.integers(1, 30)).astype(np.uint64) for _ in range(40)] + [np.zeros(50, np.uint64)] * 2
        docs = rng.permutation(len(texts))
        text, start, holder = FmIndex(texts, docs, least).matches()
        windows = {}
        for doc, words in zip(docs.tolist(), texts):
            for at in range(len(words) - least + 1):
                key = tuple(words[at : at + least].tolist())
                windows[key] = min(doc, windows.get(key, doc))
        assert sorted(zip(text.tolist(), start.tolist(), holder.tolist())) == [
            (i, at, windows[tuple(words[at : at + least].tolist())]) for i, words in enumerate(texts) for at in range(len(words) - least + 1)
        ]


def without_repeats(docs, window):
    """Texts without repeated windows, and how many words each loses, by comparing all windows."""
    first = {}
    split = {doc: re.findall(r"[^\x20\x09-\x0D]+", text or "") for doc, text in docs}
    for doc, words in split.items():
        for at in range(len(words) - window + 1):
            key = tuple(words[at : at + window])
            first[key] = min(doc, first.get(key, doc))
    rows = []
    for doc, words in split.items():
        gone = {at + i for at in range(len(words) - window + 1) if first[tuple(words[at : at + window])] < doc for i in range(window)}
        rows.append((doc, len(words), len(gone), " ".join(word for at, word in enumerate(words) if at not in gone)))
    return sorted(rows)


@pytest.mark.parametrize("window, shard", [(3, 1 << 20), (7, 1 << 20), (7, 10), (20, 100)])
def test_passages_stay_in_their_first_document(spark, monkeypatch, window, shard):
    monkeypatch.setattr(repeated_passages, "SHARD_WORDS", shard)
    rng = random.Random(window)
    vocabulary = [f"{a}{b}" for a in "abcdefghij" for b in "0123456789"]
    texts = made_up_texts(window, 30, vocabulary, 80)
    passages = made_up_texts(9, 4, vocabulary, 60)
    texts += [f"{one} {rng.choice(passages)} {other}\n" for one, other in zip(texts, made_up_texts(4, 30, vocabulary, 9))]
    texts += [*texts[:5], None, "", "\x1c \n", "a " * 900, "a " * 500, "É\x85ǅ " * 60, "É\x85ǅ " * 60, " ".join(texts)]
    ids = rng.sample(range(1000), len(texts))
    found = drop_repeated_passages(
        spark.createDataFrame([(doc, "clash", text, "clash") for doc, text in zip(ids, texts)], "doc_id long, row string, text string, n_words string").repartition(6),
        window=window,
    )
    assert found.columns == ["doc_id", "row", "n_words", "n_removed", "text"]
    assert sorted(map(tuple, found.drop("row").collect())) == without_repeats(zip(ids, texts), window)


def test_rows_without_an_id_neither_lose_nor_take_words(spark):
    text = "one two three four five"
    rows = [(None, text), (7, text), (7, text), (9, text), (9, "six " + text)]
    found = drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), window=5).collect()
    assert sorted([(row.doc_id or 0, row.n_removed, row.text) for row in found]) == [(0, 0, text), (7, 0, text), (7, 0, text), (9, 5, ""), (9, 5, "six")]
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
