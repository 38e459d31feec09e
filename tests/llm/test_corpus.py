"""Corpus operators against brute force on small rows that the tests make up."""

import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitchspark.llm.bpe import encode_and_decode, encoder_of
from pitchspark.llm.components import connected_components
from pitchspark.llm.decontamination import best_overlap, drop_leaks, find_leaks, text_words
from pitchspark.llm.html_blocks import extract_main_text, main_text
from pitchspark.llm.license_templates import NOTICES, PHRASES, compile_template, find_notices, match_end
from pitchspark.llm.line_dedup import drop_repeated_lines
from pitchspark.llm.near_duplicates import compare_groups, near_duplicates
from pitchspark.llm.perplexity import fit_spelling, judge_quality, laid_out
from pitchspark.llm.sequences import open_sequences, read_documents, sequence, write_sequences
from pitchspark.llm.storage import new_file
from pitchspark.llm.token_files import count_document_tokens
from pitchspark.llm.transcripts import fit_roles, parse_transcripts
from pitchspark.llm.word_order import CLASSES, chances, classes_of

SCHEMA = "doc_id long, text string, lang string, n_words string, __lines string"
WORDS = [a + b for a in "ka lo mi su te".split() for b in "ran vel dor nis pou gax".split()]


def prose(seed, count):
    return " ".join(random.Random(seed).choices(WORDS, k=count))


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def odd_rows():
    """Null, empty, blank and very long texts, repeated rows, and columns named like results."""
    texts = [None, "", " \n\t", "x", prose(1, 60), prose(1, 60), prose(2, 30_000), "a" * 50_000, "É\x1c\x85 ǅ ΣΑΣ don't <|endoftext|>"]
    return [(i, text, None if i % 3 else "en", "clash", None) for i, text in enumerate(texts)]


OPERATORS = {
    "lines": drop_repeated_lines,
    "notices": lambda docs: find_notices(docs, PHRASES | NOTICES),
    "near": near_duplicates,
    "quality": judge_quality,
    "leaks": lambda docs: drop_leaks(docs, docs.select(F.col("doc_id").alias("item_id"), "text").where("doc_id > 100")),
    "html": lambda docs: extract_main_text(docs, html="text"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_missing_rows_keep_their_place(spark, odd_rows, name):
    full = OPERATORS[name](spark.createDataFrame(odd_rows, SCHEMA)).toPandas()
    assert sorted(full.doc_id) == [row[0] for row in odd_rows]
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeated_lines_stay_in_the_last_document_only(spark):
    common, rare = "This line of more than forty characters is common", "This line of more than forty characters is rarer"
    rows = [(i, f"start {i}\n  {common.upper() if i % 2 else common}\t\n{rare if i < 4 else 'end'}\n{common if i == 6 else ''}") for i in range(7)]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).toPandas().set_index("doc_id")
    for i, text in rows:
        lines = text.split("\n")
        kept = [line for line in lines if i == 6 or line.strip().lower() != common.lower()]
        assert (got.text[i], got.n_lines[i], got.n_dropped[i]) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_a_crowded_filter_gives_the_same_lines(spark):
    rows = [(i, "\n".join(f"{'shared' if j % 3 else i} line number {j} " + "x" * 40 for j in range(300))) for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    wide, narrow = (drop_repeated_lines(docs, filter_size=size).toPandas().sort_values("doc_id") for size in (1 << 28, 1 << 20))
    assert wide.text.tolist() == narrow.text.tolist() and wide.n_dropped.tolist() == [200] * 5 + [0]


def test_texts_are_not_joined_with_the_common_lines(spark):
    # Made-up lines for the test: one in all documents, one in five, and ids that are missing or come twice.
    common, rarer = "This line of more than forty characters is common", "This line of more than forty characters is rarer"
    ids = [None, 0, 1, 2, 3, 3, 4, 5, 6, 6]
    rows = [(key, f"{i}\n{common}\n{rarer if i in (0, 1, 2, 4, 6) else 'end'}") for i, key in enumerate(ids)]
    docs = spark.createDataFrame([*rows, (7, None), (None, "")], "doc_id long, text string")
    joins = lambda df: df._jdf.queryExecution().sparkPlan().toString().count("Join")
    counted = lambda df: sorted((str(row.doc_id), row.text, row.n_lines, row.n_dropped) for row in df.collect())
    found = drop_repeated_lines(docs)
    assert not joins(found)
    dropped = {text: n for _, text, _, n in counted(found)}
    assert sum(dropped.values()) == 7 + 3 and dropped[rows[0][1]] == dropped[rows[8][1]] == dropped[rows[9][1]] == 0
    for most in (1, 0):
        assert joins(part := drop_repeated_lines(docs, common_lines=most)) and counted(part) == counted(found)


def test_what_every_executor_gets_follows_the_number_of_texts(spark, monkeypatch):
    sent, broadcast = [], type(spark.sparkContext).broadcast
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", lambda self, value: sent.append(value) or broadcast(self, value))
    shared = " ".join(WORDS)
    docs = spark.createDataFrame([(i, f"{shared}\n{i} {prose(3, 60)}") for i in range(6)], "doc_id long, text string")
    assert drop_repeated_lines(docs).where("n_dropped = 1").count() == 5
    assert near_duplicates(docs).where("component_id = 0").count() == 6
    assert len(sent) >= 2 and max(value.nbytes for value in sent) < 10_000


def brute_components(texts):
    sets = {}
    for i, text in texts:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in sets}


def test_near_duplicates_equal_all_pairs(spark):
    chance, texts = random.Random(7), []
    for group in range(12):
        base = prose(group, chance.choice([3, 8, 20, 60, 200])).split()
        for _ in range(12):
            words = list(base)
            for _ in range(chance.randint(0, max(1, len(words) // 25))):
                words[chance.randrange(len(words))] = chance.choice(WORDS)
            texts.append((len(texts), " ".join(words)))
    texts += [(900, None), (901, " "), (902, "one"), (903, "ONE")]
    got = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in got} == brute_components(texts)


def test_copies_without_an_id_hide_no_near_duplicates(spark):
    text, near = prose(1, 200), prose(1, 200) + " end"
    docs = spark.createDataFrame([(None, text), (1, text), (2, near)], "doc_id long, text string").coalesce(1)
    assert {row.doc_id: row.component_id for row in near_duplicates(docs).collect()} == {None: None, 1: 1, 2: 1}


def test_large_groups_are_compared_cell_by_cell(spark, monkeypatch):
    monkeypatch.setattr("pitchspark.llm.near_duplicates.CELL", 3)
    rows = [(1, 10, i, i, 100, i, bytes(128)) for i in range(10)]
    groups = spark.createDataFrame(rows, "key long, members long, node long, doc long, size long, component long, sketch binary")
    pairs = {tuple(sorted((row.a, row.b))) for row in compare_groups(groups, 80, nearest=False).collect()}
    assert pairs == set(itertools.combinations(range(10), 2))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    got = {row.node: row.component for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 120)}}


def test_leaks_survive_substitutions_and_phrases_do_not_count(spark):
    items = [(i, prose(100 + i, 30)) for i in range(5)]
    changed = items[1][1].split()
    changed[5], changed[14], changed[22] = "other", "new", "words"
    docs = [
        (0, f"{prose(1, 40)} {items[0][1].upper()} {prose(2, 40)}"),
        (1, f"{prose(3, 40)}, {', '.join(changed)}. {prose(4, 9)}"),
        (2, f"{prose(5, 40)} {' '.join(items[2][1].split()[:7])} {prose(6, 40)}"),
        (3, prose(7, 200)),
    ]
    docs, benchmark = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {(row.doc_id, row.item_id): (row.first_word, row.end_word, row.n_equal) for row in find_leaks(docs, benchmark).collect()}
    assert found == {(0, 0): (40, 70, 30), (1, 1): (40, 70, 27)}
    assert sorted(row.doc_id for row in drop_leaks(docs, benchmark).collect()) == [2, 3]


def test_short_benchmark_texts_are_found(spark):
    texts = {size: [f"w{size}x{at}" for at in range(size)] for size in (1, 3, 8, 9, 10, 11, 12)}
    docs, wanted = [], set()
    for size, words in texts.items():
        for changed in [None, *range(size if size >= 9 else 0)]:
            said = [word if at != changed else "other" for at, word in enumerate(words)]
            wanted.add((len(docs), size))
            docs.append((len(docs), f"{prose(len(docs), 20)} {' '.join(said)} {prose(size, 20)}"))
        docs.append((len(docs), f"{prose(len(docs), 20)} {' '.join(words[: size // 2])}"))
    items = [(size, " ".join(words)) for size, words in texts.items()] + [(90, None), (91, ""), (92, "?!")]
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    got = {(row.doc_id, row.item_id): row.n_equal for row in find_leaks(docs, items).collect()}

    def equal_words(text, words):
        """The most equal words over all ways to lay ``words`` on the text."""
        said, item = (text_words(value.encode()) for value in (text, " ".join(words)))
        return max(best_overlap(said, item, shift, 3)[0] for shift in range(1 - len(item), len(said)))

    best = {(row.doc_id, size): equal_words(row.text, words) for row in docs.collect() for size, words in texts.items()}
    assert got == {pair: equal for pair, equal in best.items() if equal >= 0.8 * pair[1]} and wanted >= set(got)
    assert {size for _, size in got} == set(texts)


def test_templates_accept_optional_and_replaced_words_only():
    template = compile_template("t", "[this {2} is] released under the mit license [version {1}]")
    end = lambda text: match_end(template, text.encode().split(), 0)
    assert end("released under the mit license") == 5
    assert end("this fine work is released under the mit license version 2 now") == 11
    assert end("this is released under the mit license") is None
    assert end("released under a mit license") is None
    with pytest.raises(ValueError):
        compile_template("t", "[never mandatory]")


def test_notices_count_every_place(spark):
    text = "All rights reserved. CC-BY 4.0, all Rights RESERVED; licensed under the Apache License, Version 2.0"
    row = find_notices(spark.createDataFrame([(1, text)], "doc_id long, text string"), PHRASES | NOTICES).first()
    assert row.n_words == 18
    assert Counter(notice.label for notice in row.notices) == {"reserved": 2, "cc-by": 1, "apache-2.0": 1}


def test_encoding_equals_the_tokenizers_library(spark, tokenizer, odd_rows):
    library = Tokenizer.from_file(tokenizer)
    chance = random.Random(3)
    signs = [chr(code) for code in [*range(0x1C, 0x250), *range(0x370, 0x400), 0x300, 0x2028, 0x3000, 0x1F600]]
    texts = [row[1] for row in odd_rows] + ["".join(chance.choices(signs, k=40)) for _ in range(300)]
    rows = encode_and_decode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), tokenizer).collect()
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == library.decode(ids, skip_special_tokens=False)


def test_sequences_read_back_as_written(spark, tokenizer, tmp_path, odd_rows):
    definition = open(tokenizer, encoding="utf-8").read()
    library = Tokenizer.from_file(tokenizer)
    docs = spark.createDataFrame(odd_rows, SCHEMA)
    files = write_sequences(docs, lambda texts: encoder_of(definition)[1].encode(texts), f"{tmp_path}/out", 1, 49_408, length=16, batch_sequences=4)
    got, start = {row.doc_id: row for row in read_documents(files).collect()}, 0
    stream = []
    for doc_id, text, *_ in odd_rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (got[doc_id].start, got[doc_id].n_tokens) == (start, len(ids))
        assert got[doc_id].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
        stream += ids
    first = files.orderBy("first_id").first()
    ids, mask = sequence(open_sequences(first.file), 0)
    assert len(ids) == 16 and ids[mask].tolist() == stream[: min(16, first.tokens)]


@pytest.mark.parametrize("block", [1, 3, 7, 1000])
def test_documents_cross_block_borders(spark, tmp_path, block):
    documents = [[5, 6], [], [7] * 9, [8], [9, 9, 9]]
    ids = [i for document in documents[:-1] for i in [*document, 0]] + documents[-1]
    sink, uri = new_file(f"{tmp_path}/tokens", ".bin")
    with sink:
        sink.write(np.array(ids, "<u2").tobytes())
    new_file(f"{tmp_path}/tokens", ".bin")[0].close()
    rows = count_document_tokens(spark, f"{tmp_path}/tokens", 0, block_ids=block).orderBy("document").collect()
    assert [(row.document, row.n_tokens, row.ended) for row in rows] == [(i, len(document), i < 4) for i, document in enumerate(documents)]
    assert [row.start for row in rows] == [0, 3, 4, 14, 16]


def test_pages_keep_articles_and_lose_the_rest():
    page = """<html><head><title>T</title></head><body><header>Site name</header><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies for the good of the site and of all that is in it, as you know.</div>
    <article><h1>Head&amp;line</h1><p>The first of the paragraphs\n is long enough to be seen as the text of the page.
    <p>Short.<div class='ad'>Buy it</div><p>The <b>last</b>&nbsp;one<br>ends.</p><section id="comments"><p>It was the best of it all.</p></section>
    </article><aside>More</aside><form>Name <input></form><script>var t="</p>";</script><footer>&copy; us</footer></body></html>"""
    assert main_text(page).split("\n\n") == [
        "Head&line", "The first of the paragraphs is long enough to be seen as the text of the page.", "Short.", "The last one ends."]
    long = "It is the text of a page that has no article, and it is as long as it has to be to count."
    assert main_text(f"<div>Menu</div><div>{long}</div><div>Yes.</div><div>{long}</div><div>Top</div>") == f"{long}\n\nYes.\n\n{long}"


# Made-up pages without an article, in languages with and without a list of stop words.
@pytest.mark.parametrize("long", [
    "It is the text of a page that has no article, and it is as long as it has to be to count.",
    "Команда выиграла решающий матч сезона и поднялась на первое место турнирной таблицы перед зимним перерывом.",
    "試合は後半に入ってから動き、" * 8,
])
def test_pages_without_an_article_keep_headlines_and_last_paragraphs(long):
    page = "<nav><a href=/>Home</a></nav><div>Menu</div><h1>Headline</h1><p>{0}</p><p>{0}</p><p>The end.</p><div>Top</div><footer>us</footer>"
    assert main_text(page.format(long)).split("\n\n") == ["Headline", long, long, "The end."]
    assert main_text("<nav>Home</nav><p>A short page.</p><footer>us</footer>") == "A short page."


def test_quality_rules_reject_signs_and_keep_prose(spark):
    rows = [(i, prose(i, 120), "en") for i in range(60)]
    rows += [(100, " ".join(f"{word}&%#" for word in prose(100, 120).split()), "en"), (101, prose(101, 40), "en"), (102, "ka lo mi " * 40, "en")]
    got = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).toPandas().set_index("doc_id").sort_index()
    assert got.kept[:60].all() and not got.kept[[100, 101, 102]].any()
    assert got.base_failed[[100, 101, 102]].tolist() == [False, True, True]
    for i, text, _ in rows:
        words = text.split()
        windows = defaultdict(list)
        for at in range(len(words) - 2):
            windows[tuple(words[at : at + 3])].append(at)
        repeated = {at + k for places in windows.values() if len(places) > 1 for at in places for k in range(3)}
        assert got.n_repeat_words[i] == len(repeated) and got.word_chars[i] == sum(map(len, words))
        assert got.n_symbols[i] == len(re.findall(r"[#*$%&|<>]", text))


def test_quality_rules_reject_words_in_random_order(spark):
    # Made-up prose: three words can follow each word. The last document has the first one's words shuffled.
    chance, rows = random.Random(9), []
    for i in range(60):
        at, words = chance.randrange(30), []
        for _ in range(200):
            words.append(WORDS[at])
            at = (7 * at + chance.randrange(3)) % 30
        rows.append((i, " ".join(words), "en"))
    rows.append((100, " ".join(chance.sample(rows[0][1].split(), 200)), "en"))
    got = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"), max_repeated=1.0).toPandas().set_index("doc_id").sort_index()
    assert got.kept[:60].all() and not got.kept[100] and not got.base_failed[100]
    assert abs(got.excess_loss[100] - got.excess_loss[0]) < 1e-9


def test_a_language_without_words_has_no_losses(spark):
    rows = [(1, None, "xx"), (2, " ", "xx"), (3, prose(3, 60), "en")]
    got = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).orderBy("doc_id").collect()
    assert [(row.n_words, row.excess_loss is None, row.kept) for row in got] == [(0, True, False), (0, True, False), (60, False, True)]


def test_chances_of_all_characters_after_a_beginning_add_up_to_one(spark):
    model = fit_spelling(spark.createDataFrame([(prose(i, 5), "en") for i in range(4)], "text string, lang string"))["en"]
    seen = sorted({letter for i in range(4) for word in prose(i, 5).split() for letter in word + "\n"})
    assert model.characters == len(seen)
    for beginning in (" ", " k", " ka", " karan", " kzz", " zzzz", " ranzk"):
        codes, place, ends = laid_out([beginning + letter for letter in [*seen, "é"]])
        assert np.exp(-model.losses(codes, place)[ends]).sum() == pytest.approx(1)


def test_short_words_have_their_own_class_and_long_ones_that_of_their_ending():
    found = classes_of([b"", b"the", b"then", b"walking", b"thinking", b"ing", "né".encode(), b"the"]).tolist()
    assert found[1] == found[7] != found[2] and found[3] == found[4] != found[5] and all(0 < number < CLASSES for number in found)


def test_chances_after_each_class_add_up_to_one():
    rng = np.random.default_rng(1)
    for counts in (rng.poisson(0.02, (CLASSES, CLASSES)), np.zeros((CLASSES, CLASSES), int), np.diag(np.arange(CLASSES))):
        np.testing.assert_allclose(chances(counts).sum(axis=1), 1)
        assert (chances(counts)[:, 1:] > 0).all()


def test_roles_are_recovered_in_held_out_transcripts(spark):
    # Made-up chats: one turn in ten has no speaker marker.
    chance, rows = random.Random(5), []
    for i in range(400):
        turns = [(role, prose(1000 * i + at, 9 if role == "user" else 60)) for at, role in enumerate(["user", "assistant"] * 3)]
        lines = [f"{'' if chance.random() < 0.1 else role.title() + ': '}{text}" for role, text in turns]
        rows.append((i, "\n".join(lines), [f"{role}+" for role, _ in turns], turns))
    chats = spark.createDataFrame(rows, "id int, transcript string, line_roles array<string>, told array<struct<role: string, text: string>>")
    parsed = parse_transcripts(chats.where("id >= 200"), fit_roles(chats.where("id < 200")))
    assert parsed.where("turns = told").count() >= 190
    empty = parse_transcripts(spark.createDataFrame([(None,), (" \n",)], "transcript string"), fit_roles(chats.limit(0))).collect()
    assert [(row.turns, row.chat) for row in empty] == [([], "")] * 2


def test_pipeline_keeps_one_of_repeated_rows(spark):
    import corpus_pipeline

    rows = [(1, prose(1, 90)), (1, prose(1, 90)), (2, prose(1, 90)), (3, prose(3, 90)), (3, prose(4, 90)), (None, prose(5, 90)), (None, prose(5, 90)), (None, prose(3, 90))]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert Counter(map(tuple, kept.collect())) == Counter([rows[0], rows[3], rows[4], rows[5]])


def test_pipeline_keeps_one_clean_document_of_each_kind(spark, data_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data_dir)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    result = corpus_pipeline.run(spark, data_dir)
    assert result.count() == result.select("doc_id").distinct().count() > 0
