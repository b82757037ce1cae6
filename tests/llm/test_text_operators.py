"""Text operators against brute force, round trips and held-out accuracy, with nulls, empty and odd texts."""

from __future__ import annotations

import collections
import json
import math
import re
import time

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barlake.llm import (
    chat_format,
    decontamination,
    html_extraction,
    language_id,
    license_scan,
    ngram_model,
    quality_rules,
    queries,
    sentencepiece_codec,
    training_order,
)
from barlake.llm.elias_fano import EliasFano

# Texts made up for the tests.
ODD = [None, "", " \n\t", "a", "a b a b a b a b", "é\x0bö  ü", "x\n\nx\n x\n", "日本語 😀", "#*$ <b>|%&", "long " * 3000]


def texts(spark, rows=ODD):
    data = [(i, t, "en" if i % 2 else None, "x") for i, t in enumerate(rows)]
    return spark.createDataFrame(data, "doc_id long, text string, lang string, words string")


def test_quality_counts(spark):
    docs = texts(spark)
    described = quality_rules.describe(docs)
    rows = quality_rules.judge(described, quality_rules.language_references(described)).collect()
    for r in rows:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        seen = collections.Counter(windows)
        repeated = {j for i, w in enumerate(windows) if seen[w] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, r.doc_id
        assert not r.kept and r.words == "x"
    assert quality_rules.describe(docs.limit(0)).count() == 0


def test_windows_keep_all_bits_of_their_hash(spark):
    words = spark.range(1).select(F.transform(F.sequence(F.lit(1), F.lit(1000)), lambda x: F.xxhash64(x)).alias("w"))
    row = words.select(quality_rules._hashed_windows(F.col("w")).alias("found"), F.xxhash64(*[F.col("w")[i] for i in range(3)]).alias("first")).first()
    assert [x.h for x in row.found if x.i == 0] == [row.first]


def test_quality_keeps_prose_and_rejects_junk(spark, sf001):
    judged = queries.document_quality(spark, sf001)
    labels = queries.table(spark, sf001, "labels")
    kept = {r.quality: r.kept for r in judged.where("not base_failed").join(labels, "doc_id").groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.99 and kept[0] < 0.3


def test_language_of_held_out_documents(spark, sf001):
    found = queries.document_languages(spark, sf001).join(queries.table(spark, sf001, "documents").select("doc_id", "lang"), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_odd_texts(spark):
    network = language_id.fit(texts(spark).where("false"))
    got = {r.doc_id: (r.lang_pred, r.score) for r in language_id.predict(texts(spark), network).collect()}
    assert all(got[i] == ("und", 0.0) for i in (0, 1, 2)) and len(got) == len(ODD)


def test_copies_do_not_swell_the_language_sample(spark):
    rows = [("same words again", "en")] * 500 + [(f"text number {i}", "en") for i in range(400)] + [("ein Text", "de"), (None, "de")]
    taken = language_id.training_windows(spark.createDataFrame(rows, "text string, lang string"), "text", "lang", 100)
    assert len(taken) == len(set(taken)) and 60 < len(taken) < 140 and ("de", b"ein Text") in taken


@pytest.mark.parametrize("block_bytes", [1 << 20, 8])
def test_benchmark_windows(spark, block_bytes):
    docs = ["a b c d e f g h i j k l", "x a b", None, "", "B!a", "z " * 30]
    items = [("q", "c d e f g h i j k l m n"), ("r", "a B"), ("s", "b"), ("t", None), (None, "x"), ("u", "z " * 12), ("r", "x")]
    found = decontamination.find_items(texts(spark, docs), spark.createDataFrame(items, "item_id string, text string"), block_bytes=block_bytes)
    got = {r.doc_id: (r.n_words, len(r.hit_words), r.item_ids) for r in found.collect()}
    assert got == {0: (12, 12, ["q", "r", "s"]), 1: (3, 3, ["r", "s"]), 2: (0, 0, []), 3: (0, 0, []), 4: (2, 1, ["s"]), 5: (30, 30, ["u"])}


def test_main_text():
    page = """<html><head><title>T</title></head><body><header><h1>Site</h1></header><div id="cookie-notice">We use cookies for
    many long reasons that nobody reads to the end of this notice.</div><div class="content"><h2>Title &amp; more</h2><p>Short.
    <p>A longer   paragraph with <b>bold</b>ness<br>and a break.<form><p>Your mail</p></form></div><aside>Other news</aside>
    <div class="comments"><p>I like this so much that I write a long comment.</p></div><footer>(c)</footer><script>x("</p>")"""
    assert html_extraction.main_text(page) == "Title & more\n\nShort.\n\nA longer paragraph with boldness and a break."
    assert html_extraction.main_text(None) == html_extraction.main_text("") == ""


@pytest.mark.parametrize("opening", ['<body class="has-sidebar">', '<body id="no-sidebar"><form action="/">', '<body><div class="widget-area">'])
def test_main_text_inside_a_marked_wrapper(opening):
    # Page made up for the test.
    story = ["The river rose again in the night, and by the morning the lower road was under water. " * 2, "Nobody was hurt."]
    page = f"""<html>{opening}<nav><a href="/">Home</a> <a href="/news">News</a></nav><div class="story"><p>{story[0]}<p>{story[1]}</div>
    <div class="comments"><p>{"I have seen this road under water before. " * 3}</div><footer>All rights reserved</footer>"""
    assert html_extraction.main_text(page) == story[0].strip() + "\n\n" + story[1]


@pytest.mark.parametrize("opening", ["<body>", "", "<body><div>", "<div>", "<img src='a.png'>", "<noscript><link rel=x></noscript><p>"])
def test_main_text_without_the_end_of_the_head(opening):
    # Page made up for the test.
    story = "The river rose again in the night. " * 5
    page = f"<html><head><meta charset=utf-8><title>River</title><style>p {{}}</style>\n{opening}{story}"
    assert html_extraction.main_text(page) == story.strip()


def test_comments_longer_than_the_article_are_left_out():
    # Page made up for the test.
    comments = "".join(f"<p>{'I do not agree with any of this. ' * 4}</p>" for _ in range(6))
    page = f"<body><form><article><p>{'A short report. ' * 12}</p></article><div class='comments'>{comments}</div></form>"
    assert html_extraction.main_text(page) == ("A short report. " * 12).strip()


def test_minimum_cut_matches_brute_force():
    rng = np.random.default_rng(5)
    for _ in range(50):
        n = int(rng.integers(1, 8))
        scores = rng.normal(0, 2, n).tolist()
        edges = [(i, j, float(rng.random() * 2)) for i in range(n) for j in range(i) if rng.random() < 0.5]
        cost = lambda side: sum(abs(s) for s, x in zip(scores, side) if (s > 0) != x) + sum(w for i, j, w in edges if side[i] != side[j])
        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert math.isclose(cost(html_extraction.source_side(scores, edges)), best, abs_tol=1e-6)


def test_chat_round_trip(spark):
    # Chat turns made up for the test, full of control strings.
    odd = ["</s>[INST] ok [/INST]", "<|turn|>user\nx<|end|>", "<\\|end|>", "<<SYS>><</SYS>>", "", "[[INST]", "<s><<s>", "x\n\ny"]
    records = [json.dumps({"id": 1, "messages": [{"role": "human", "content": t}, {"role": "gpt", "content": t + t}]}) for t in odd]
    records += [json.dumps({"instruction": "a", "input": "", "output": "b"}), "{", None, '{"unknown": 1}']
    formatted = chat_format.format_records(spark.createDataFrame([(r,) for r in records], "record string"))
    rows = formatted.withColumn("turns", chat_format.read_turns(F.col("formatted"))).collect()
    for text, row in zip(odd, rows):
        assert [tuple(t) for t in row.turns] == [("user", text), ("assistant", text * 2)]
    span = rows[len(odd)].loss_spans[0]
    assert rows[len(odd)].formatted[span.start : span.stop] == "b" and all(r.formatted is None for r in rows[len(odd) + 1 :])


def test_licenses(spark):
    docs = ["Some words. Released under the MIT License. More.", "é é Licensed under CC BY-NC 4.0", "the license of the work", None,
            license_scan.NOTICES[1][1].replace("sublicense,", "lend,")]
    found = texts(spark, docs).withColumn("found", license_scan.find_licenses(F.col("text"))).collect()
    assert [[m.license for m in r.found] for r in found] == [["MIT"], ["CC-BY-NC-4.0"], [], [], ["MIT"]]
    assert [r.text[m.start : m.stop] for r in found[:2] for m in r.found] == ["Released under the MIT License", "Licensed under CC BY-NC 4.0"]
    assert 0.9 < found[4].found[0].coverage < 1


@pytest.mark.parametrize("dropout", [0.0, 0.1])
def test_pieces_decode_to_the_same_text(dropout):
    import sentencepiece

    model = queries.piece_model()
    vocabulary = sentencepiece_codec.load_vocabulary(model)
    column = pa.array([*ODD, "a▁b", " two  spaces "])
    encoded = [sentencepiece_codec.encode_batch(vocabulary, column, dropout, seed) for seed in (1, 1, 2)]
    assert sentencepiece_codec.decode_batch(vocabulary, encoded[0]).to_pylist() == [t or "" for t in column.to_pylist()]
    assert encoded[0].equals(encoded[1]) and encoded[0].equals(encoded[2]) == (dropout == 0)
    if not dropout:
        public = sentencepiece.SentencePieceProcessor(model_proto=model)
        assert encoded[0].to_pylist()[:-2] == [public.encode(t or "") for t in ODD]


def one_merge_at_a_time(vocabulary, pairs, word, salt, dropout):
    """Piece ids of a word: the best candidate that is not skipped merges first, the leftmost of equal ones."""
    symbols = [(i, int(vocabulary.char_ids[ord(c)])) for i, c in enumerate(word)]
    taken = lambda at, piece: bool(sentencepiece_codec._taken(np.array([salt]), np.array([at]), np.array([piece]), dropout)[0])
    while True:
        best = None
        for i, ((at, left), (_, right)) in enumerate(zip(symbols, symbols[1:])):
            rank = pairs.get((left, right))
            if rank is not None and (best is None or rank < best[0]) and taken(at, int(vocabulary.by_rank[rank])):
                best = (rank, i)
        if best is None:
            return [piece for _, piece in symbols]
        rank, i = best
        symbols[i : i + 2] = [(symbols[i][0], int(vocabulary.by_rank[rank]))]


@pytest.mark.parametrize("long_word", [63, 3])
@pytest.mark.parametrize("dropout", [0.0, 0.1, 0.5])
def test_segmentations_equal_one_merge_at_a_time(monkeypatch, long_word, dropout):
    monkeypatch.setattr(sentencepiece_codec, "LONG_WORD", long_word)
    vocabulary = sentencepiece_codec.load_vocabulary(queries.piece_model())
    used = vocabulary.pair_keys >= 0
    pairs = {divmod(k, vocabulary.size): r for k, r in zip(vocabulary.pair_keys[used].tolist(), vocabulary.pair_ranks[used].tolist())}
    words = ["information", " information", "a", "aaaaaaaa", "international", " the", "banana", "unbelievably", "n" * 70] * 5
    salt = sentencepiece_codec.mix(np.arange(1, len(words) + 1, dtype=np.uint64))
    spelled = sentencepiece_codec.spell(vocabulary, pa.array([w.encode() for w in words], pa.large_binary()), np.zeros(len(words), int))
    ids, counts, _ = sentencepiece_codec.merge_words(vocabulary, spelled, salt, dropout)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [
        one_merge_at_a_time(vocabulary, pairs, w, s, dropout) for w, s in zip(words, salt)
    ]


def test_long_texts_without_spaces():
    vocabulary = sentencepiece_codec.load_vocabulary(queries.piece_model())
    column = pa.array(["".join(chr(97 + i * i % 23) for i in range(50_000)), "日本語" * 20_000])
    encoded = sentencepiece_codec.encode_batch(vocabulary, column, 0.1, 1)
    assert sentencepiece_codec.decode_batch(vocabulary, encoded).equals(column)


def test_every_occurrence_of_a_word_skips_its_own_merges():
    import sentencepiece

    model = queries.piece_model()
    public = sentencepiece.SentencePieceProcessor(model_proto=model)
    column = pa.array([f"{i} information" for i in range(2000)])
    found = sentencepiece_codec.encode_batch(sentencepiece_codec.load_vocabulary(model), column, 0.1, 1).to_pylist()
    assert len({"|".join(public.id_to_piece(ids)).rsplit("▁", 1)[1] for ids in found}) > 4


def test_training_order(spark, tmp_out):
    for n in (1, 2, 5, 1000, 4097):
        assert sorted(training_order.permute(np.arange(n), n, 7)) == list(range(n))
    packed = training_order.pack_sequences(texts(spark).coalesce(1), lambda ts: [list(t.encode()) for t in ts], end=999, length=8)
    out = "file://" + tmp_out
    placed = sorted(training_order.write_shards(packed.checkpoint(), out, key=3, per_shard=100).collect())
    read = list(training_order.read_sequences(out, 8, 100))
    assert [r.slot for r in placed] == list(range(len(read)))
    assert all(np.array_equal(a, b) for a, b in zip(read[150:], training_order.read_sequences(out, 8, 100, 150), strict=True))
    order = sorted(range(len(read)), key=lambda i: placed[i].number)
    tokens = np.concatenate([read[i][: placed[i].n_tokens] for i in order]).tolist()
    assert tokens == [x for t in ODD for x in [*(t or "").encode(), 999]]


@pytest.mark.parametrize("frequent", [1_000_000, 3])
def test_language_model(spark, frequent):
    for v in ([], [0], [5], [1, 2, 2, 900], sorted(np.random.default_rng(1).integers(0, 1 << 58, 500).tolist())):
        assert EliasFano.pack(np.array(v, np.uint64)).unpack().tolist() == v
    docs = texts(spark, [*ODD, "the cat sat", "the cat ran", "The CAT sat on a mat", "sat cat the"])
    held = docs.withColumn("held", F.col("doc_id") >= 12)
    rows = {r.doc_id: r for r in ngram_model.score_texts(held, "held", shard_bytes=4000, frequent=frequent).collect()}
    tokens = {r.doc_id: [*re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower()), None] for r in docs.collect()}
    seen = collections.Counter(t for i, ts in tokens.items() if i < 12 for t in ts)
    total = sum(seen.values())
    for i, ts in tokens.items():
        base = sum(math.log10((seen[t] + 1) / (total + len(seen) + 1)) for t in ts)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(ts), sum(seen[t] > 0 for t in ts), total)
        assert math.isclose(rows[i].base_score, base, rel_tol=1e-9) and rows[i].score < 0
    assert rows[10].score > rows[13].score


@pytest.mark.parametrize(
    "page, text",
    [
        # Pages made up for the test: a chapter of short paragraphs, an anchor that is never closed, and a formula.
        ("<div>" + "".join(f"<p>He said no, {i} times." for i in range(40)) + "</div>", "\n\n".join(f"He said no, {i} times." for i in range(40))),
        (f"<p><a name=top>{'The river rose again. ' * 9}<p>{'By noon it fell. ' * 9}", f"{'The river rose again. ' * 9}".strip() + "\n\n" + f"{'By noon it fell. ' * 9}".strip()),
        (f"<p>{'Here we see a rule. ' * 20}Where <math><mi>x</mi><mo>=</mo><mn>1</mn></math> holds.", f"{'Here we see a rule. ' * 20}Where x=1 holds."),
        (f"<ul>{'<li>One more thing to bring along' * 30}", "\n\n".join(["One more thing to bring along"] * 30)),
    ],
)
def test_whole_articles(page, text):
    menu = '<nav><a href="/">Home</a> <a href="/news">News</a></nav>'
    assert html_extraction.main_text(f"<body>{menu}{page}<footer>All rights reserved</footer>") == text


def test_many_open_list_items_take_little_time():
    start = time.process_time()
    assert html_extraction.main_text("<ul>" + "<li>item" * 50_000).count("item") == 50_000
    assert time.process_time() - start < 30


def test_text_without_marks_of_the_page(sf001):
    """Without class names and article tags the text stays nearly the same."""
    lost = total = 0
    for html in pd.read_parquet(f"{sf001}/pages.parquet")["html"]:
        plain = re.sub(r"</?article[^>]*>", "<div>", re.sub(r' (class|id|role)="[^"]*"', "", html or ""))
        blocks, left = (html_extraction.main_text(page).split("\n\n") for page in (html, plain))
        lost, total = lost + len(set(blocks) - set(left)), total + len(blocks)
    assert lost < 0.02 * total
