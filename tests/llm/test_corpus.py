"""Corpus operators on small rows made up for the tests, against brute force, round trips and held-out accuracy."""

import gzip
import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from supportlake.llm import queries
from supportlake.llm.archives import payload_report, read_captures, write_captures
from supportlake.llm.fingerprints import band_lexicon, fingerprint_text, likeness, with_fingerprints
from supportlake.llm.language import identify_languages, keep_known_languages, train_language_model
from supportlake.llm.language_model import BACKOFF, score_texts
from supportlake.llm.main_text import PRIOR, content_side, extract_main_text, main_texts, train_block_weights
from supportlake.llm.mixing import mix_sources, mixed_documents, word_count
from supportlake.llm.near_duplicates import drop_near_duplicates, near_duplicates
from supportlake.llm.nearest_vectors import nearest_vectors
from supportlake.llm import sentencepiece as subwords
from supportlake.llm.sentencepiece import Encoder, decode_documents, encode_documents, load_piece_model
from supportlake.llm.url_filter import judge_urls, train_url_classifier
from supportlake.session import new_run_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size int, component string"


def words(seed, n):
    draw = random.Random(seed)
    return [draw.choice("stone river cloud apple green seven walk under light paper".split()) + str(draw.randrange(400))
            for _ in range(n)]


def documents(spark, texts, source="a"):
    rows = [(i, t, "en", source, 0, None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def shingles(text):
    found = (text or "").encode().lower().split()
    width = min(5, len(found))
    return {tuple(found[i:i + width]) for i in range(len(found) - width + 1)} if found else set()


def test_near_duplicates_match_brute_force(spark):
    draw, texts = random.Random(7), [None, "", " \t", "one", "ONE ", "two three", "ünï Ünï"]
    for seed in range(12):
        base = words(seed, draw.choice([6, 40, 120, 2000]))
        texts.append(" ".join(base))
        for _ in range(8):
            copy = list(base)
            for _ in range(draw.randrange(1, 8)):
                copy[draw.randrange(len(copy))] = f"edit{draw.random()}"
            texts.append(" ".join(copy).upper() if draw.random() < 0.3 else " ".join(copy))
    texts += texts[-3:]
    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((parent[i], parent[j]))
                parent = [low if p == high else p for p in parent]
    found = {r["doc_id"]: r for r in near_duplicates(documents(spark, texts)).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == parent
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found.values())


def test_near_duplicates_with_null_and_repeated_ids(spark):
    text = " ".join(words(1, 30))
    docs = spark.createDataFrame([(None, text), (5, text), (5, text), (9, text), (None, None)], "doc_id long, text string")
    found = near_duplicates(docs).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in found) == [
        (0, 0, True), (0, 0, True), (5, 5, True), (5, 5, True), (9, 5, False)]
    assert sorted(r["doc_id"] or 0 for r in drop_near_duplicates(docs).collect()) == [0, 0, 5]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_mix_comes_near_the_targets(spark):
    rows = [(i, " ".join(["w"] * (i % 9)), "en", s, 0, None, "x") for s, n in (("a", 900), ("b", 300), (None, 60)) for i in range(n)]
    docs = spark.createDataFrame(rows, DOCS)
    mix = mix_sources(docs, word_count(F.col("text"))).toPandas()
    assert len(mix) == len(rows) and (mix["taken"] <= 2 * mix["size"]).all()
    for _, source in mix.groupby("source", dropna=False):
        assert abs(source["taken"].sum() - source["target"].iloc[0]) <= 20
        assert source["target"].iloc[0] <= 2 * source["source_size"].iloc[0]
    total = mix.drop_duplicates("source")["target"].sum()
    assert total == pytest.approx(1.5 * mix["size"].sum())
    again = mix_sources(docs.repartition(7), word_count(F.col("text"))).toPandas()
    order = ["source", "doc_id"]
    assert again.sort_values(order)["taken"].tolist() == mix.sort_values(order)["taken"].tolist()
    taken = mixed_documents(docs, word_count(F.col("text")))
    assert taken.columns == docs.columns and taken.count() == mix["copies"].sum()
    assert mix_sources(docs.limit(0), word_count(F.col("text"))).count() == 0


def test_languages(spark):
    # Made-up sentences from a few frequent words of each language.
    common = {"en": "the and of that with this from have which would".split(),
              "de": "der und nicht eine durch werden auch über nach wird".split()}
    draw = random.Random(3)

    def say(lang, n):
        return " ".join(draw.choice(common[lang]) for _ in range(n))

    rows = [(i, say(lang, 60), lang) for lang in common for i in range(40)]
    model = train_language_model(spark.createDataFrame(rows + [(1, None, "en"), (2, "the", None)], "id long, text string, lang string"))
    tests = [say("en", 30), say("de", 30), say("en", 60) + " " + say("de", 30), None, "", "12 - 34!", "the " * 50_000]
    docs = documents(spark, tests)
    found = identify_languages(docs, model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found] == ["en", "de", "en", "und", "und", "und", "en"]
    assert sorted(found[2]["langs"]) == ["de", "en"] and 0.55 < found[2]["score"] < 0.75 and found[3]["score"] == 0
    assert [r["doc_id"] for r in keep_known_languages(docs, model).orderBy("doc_id").collect()] == [0, 1, 2, 6]
    nothing = train_language_model(docs.limit(0))
    assert identify_languages(docs.limit(1), nothing).first()["lang_pred"] == "und"


def test_a_short_passage_in_another_language_counts(spark):
    # Made-up sentences from a few frequent words of each language.
    draw = random.Random(5)
    common = {"en": "the and of that with this from have which would".split(),
              "de": "der und nicht eine durch werden auch über nach wird".split()}

    def say(lang, n):
        return " ".join(draw.choice(common[lang]) for _ in range(n))

    rows = [(say(lang, 60), lang) for lang in common for _ in range(300)]
    model = train_language_model(spark.createDataFrame(rows, "text string, lang string"))
    found = identify_languages(documents(spark, [say("en", 2000) + " " + say("de", 20)]), model).first()
    assert found["lang_pred"] == "en" and found["langs"] == ["en", "de"] and 0 < found["shares"][1] < 0.02


def test_a_language_with_few_different_texts_is_learnt(spark):
    rows = [(f"text number {i}", "en") for i in range(300)] + [("immer der gleiche Text", "de")] * 300
    model = train_language_model(spark.createDataFrame(rows, "text string, lang string"), per_language=20)
    assert model.languages == ("de", "en")


def test_unlabelled_documents_are_kept(spark):
    docs = documents(spark, ["some text", None, "", "12 - 34!", "ein Text"]).withColumn("lang", F.lit(None).cast("string"))
    kept = keep_known_languages(docs, train_language_model(docs))
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 4]


def test_language_accuracy_on_documents_not_learnt_from(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = queries.document_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_tokens_give_the_text_back(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = load_piece_model(path)
    texts = ["hello world", "", None, "  two  spaces ", "tab\tline\r\n\n", "日本語 😀 naïve", "x" * 3000, " ", "a"]
    encoded = encode_documents(documents(spark, texts), model)
    rows = decode_documents(encoded, model).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == texts
    assert [r["n_tokens"] for r in rows] == [len(r["tokens"] or []) for r in rows]


def test_tokens_are_those_of_the_model():
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, source = load_piece_model(path), sentencepiece.SentencePieceProcessor(model_file=path)
    tokens, _ = Encoder(model).encode(["the information"])
    assert [model.pieces[t] for t in tokens] == ["▁the", "▁information"]
    draw = random.Random(4)
    letters = "etaoinshrdlu" * 3 + "ßéжд日本語的😀Ⅷ-.1" + " " * 8 + "\n\t"
    texts = ["therhean questions unbelievably", "  two   spaces ", "x" * 3000, "日本語の文章" * 90, "", " ", "\n\n a",
             *("".join(draw.choices(letters, k=draw.randrange(1, 400))) for _ in range(300)),
             *("".join(draw.choices(letters[:36], k=draw.randrange(90, 400))) for _ in range(50))]
    tokens, counts = Encoder(model).encode(texts)
    assert [t.tolist() for t in np.split(tokens, np.cumsum(counts)[:-1])] == source.encode(texts)


def test_long_words_do_not_fill_the_memory(monkeypatch):
    model = load_piece_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    monkeypatch.setattr(subwords, "_CACHE", 5000)
    encoder, texts = Encoder(model), ["".join(random.Random(n).choices("日本語の文章", k=900)) for n in range(40)]
    for text in texts:                                   # each is one word
        tokens, _ = encoder.encode([text])
        assert tokens.tolist() == Encoder(model).encode([text])[0].tolist() and len(encoder.known) <= 6


def test_nearest_vectors_recall_and_order(spark):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(3000, 16)) * draw.uniform(0.5, 2, size=(3000, 1))
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [math.nan] * 16), (9004, [None] + [1.0] * 15), (None, [1.0] * 16), (9005, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, table.where("vec_id % 100 = 0"), k=20).toPandas()
    hits = []
    for query, best in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -math.inf
        want = np.lexsort((np.arange(3000), -scores))[:20]
        hits.append(len(set(want) & set(best["vec_id"])) / 20)
        assert best.sort_values("rank")["rank"].tolist() == list(range(1, 21))
        assert np.allclose(best["score"], scores[best["vec_id"]])
    assert len(hits) == 30 and np.mean(hits) >= 0.9
    assert found[found["query_id"] == 100].sort_values("rank")["vec_id"].tolist()[:5] != []
    assert nearest_vectors(table.limit(0), table.limit(0)).count() == 0


def test_nearest_vectors_among_many_copies(spark):
    draw = np.random.default_rng(8)
    vectors = draw.normal(size=(9000, 16))
    vectors[::3] = vectors[0]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    asked = [i for i in range(9000) if i % 3 and i % 50 == 0] + [0, 3, 6000]
    found = nearest_vectors(table, table.where(F.col("vec_id").isin(asked)), k=20).toPandas()
    hits = {}
    for query, best in found.groupby("query_id"):
        scores = np.round(vectors @ vectors[query], 9)
        scores[query] = -math.inf
        hits[query] = len(set(np.lexsort((np.arange(9000), -scores))[:20]) & set(best["vec_id"])) / 20
    assert sorted(hits) == sorted(asked) and np.mean(list(hits.values())) >= 0.9
    assert hits[0] == hits[3] == hits[6000] == 1


# A made-up page with the kinds of boilerplate that surround an article.
PAGE = """<html><head><title>T</title><script>x("<p>no</p>")</script></head><body><header><h1>Site</h1></header>
<nav><a href=/a>Home</a> <a href=/b>News</a></nav><div id="cookie-notice">We use cookies.</div>
<main><article><h1>A &amp; B</h1><p>First  paragraph<br>of the text, with <a href=x>a link</a>.<p>Second one.
<ul><li>Ti.<li>Point two</ul></article><section class="comments"><p>Nice article, thanks a lot for it!</p></section></main>
<aside><p>Read these other stories as well.</p></aside><form><label>Mail</label><input></form><footer>&copy; us</footer>"""


def test_main_text(spark):
    want = "A & B\nFirst paragraph of the text, with a link.\nSecond one.\nTi.\nPoint two"
    assert extract_main_text(PAGE, PRIOR) == want
    plain = "<div><a href=1>One</a> <a href=2>Two</a></div><p>" + "A long paragraph tells the whole story. " * 5 + "</p>"
    assert extract_main_text(plain, PRIOR) == ("A long paragraph tells the whole story. " * 5).strip()
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", ""), (None, "u", "<p")], "page_id long, url string, html string")
    found = main_texts(pages, train_block_weights(pages)).collect()
    assert [r["text"] for r in found] == [want, "", "", ""] and found[0]["n_chars"] == len(want)


def test_article_in_a_wrapper_named_like_boilerplate():
    # A made-up page whose layout wrapper is named after its sidebar.
    page = """<body><div class="layout has-sidebar"><article><p>The first paragraph tells the story.</p><p>The second one ends it.</p></article>
    <div class="sidebar"><p>Read these other stories as well.</p></div>
    <div id="comments"><article><p>Nice article, thanks a lot for it!</p></article></div></div></body>"""
    assert extract_main_text(page, PRIOR) == "The first paragraph tells the story.\nThe second one ends it."


@pytest.mark.parametrize("page", [
    '<article class="post category-social"><p>{}</p><p>{}</p></article>',
    '<article><p>{}</p><svg width="1"/><p>{}</p></article>',
    '<article><p>{}</p><video-player></video-player><p>{}</p></article>',
    '<article><p>{}</p><object data="a.pdf"><p>{}</p></article>',
    '<article><p><picture><source srcset="a"><img src="b"></picture>{}</p><p>{}</p></article>',
    '<article><p>{}</p><svg><text>Drawn words stay out of it.</text></svg><p>{}</p></article>',
    '<article class="ad"><p>Buy this now, it is cheap.</p></article><main><p>{}</p><p>{}</p></main>',
])
def test_articles_keep_their_text(page):
    # Made-up pages with mark-up that is easily taken for the start of something hidden.
    first, second = "The story begins with a long walk.", "It ends with a cup of tea."
    around = "<body><nav><a href=/>Home</a></nav>{}<aside class=related><p>Read these other stories as well.</p></aside></body>"
    assert extract_main_text(around.format(page.format(first, second)), PRIOR) == f"{first}\n{second}"


def test_pictures_do_not_part_a_paragraph(spark):
    page = "<article><p>Before <picture><source srcset=a><img src=b></picture>and after it.</p></article>"
    assert extract_main_text(page, PRIOR) == "Before and after it."
    long = "<article>" + "<p>A sentence of a very long page.</p>" * 20_000 + "</article>"
    pages = spark.createDataFrame([(1, "u", long)], "page_id long, url string, html string")
    assert main_texts(pages, PRIOR).first()["text"].count("\n") == 19_999
    assert main_texts(pages.limit(0), train_block_weights(pages.limit(0))).count() == 0


def cut_price(side, costs, edges):
    return (sum(abs(c) for c, s in zip(costs, side, strict=True) if (c > 0) != s)
            + sum(w for a, b, w in edges if side[a] != side[b]))


def test_cut_is_minimal():
    draw = random.Random(2)
    for _ in range(40):
        n = draw.randrange(2, 9)
        costs = [draw.uniform(-2, 2) for _ in range(n)]
        edges = [(i, j, draw.uniform(0, 1)) for i in range(n) for j in range(i) if draw.random() < 0.5]
        best = min(cut_price([bool(m >> i & 1) for i in range(n)], costs, edges) for m in range(1 << n))
        assert cut_price(content_side(costs, edges), costs, edges) == pytest.approx(best)


def test_archives_round_trip(spark):
    long, inner = "<p>é</p>" * 40, "WARC/1.0\r\nWARC-Type: response\r\n\r\n" * 8
    rows = [(4, "http://a.example/x y", long), (2, "http://a.example/", long), (3, None, None), (5, "u", "short"), (6, "u", "short"),
            (7, "http://b.example/?q#f", inner), (8, "u", long)]
    folder = new_run_dir(spark, "test-archives")
    write_captures(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    captures = {r["page_id"]: r for r in read_captures(spark, folder).collect()}
    assert captures[7]["response"]["payload"] == inner.encode() and b"Host: b.example" in captures[7]["request"]
    found = {r["page_id"]: r for r in payload_report(read_captures(spark, folder)).collect()}
    for page, _, html in rows:
        data = (html or "").encode()
        assert (found[page]["payload_bytes"], found[page]["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
    assert {p: r["refers_to"] for p, r in found.items()} == {2: None, 3: None, 4: 2, 5: None, 6: None, 7: None, 8: 2}
    assert found[8]["record_type"] == "revisit" and found[5]["record_type"] == "response"


def test_archives_of_repeated_rows_and_none(spark):
    rows = [(1, "u", "<p>twice</p>" * 20)] * 2 + [(2, "u", "short")] * 2 + [(3, "v", "<p>twice</p>" * 20), (None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = new_run_dir(spark, "test-archives")
    write_captures(pages, folder)
    found = payload_report(read_captures(spark, folder, payloads=False)).collect()
    assert sorted((r["page_id"] or 0, r["payload_bytes"], r["record_type"], r["refers_to"]) for r in found) == [
        (0, 0, "response", None), (1, 240, "response", None), (1, 240, "revisit", 1), (2, 5, "response", None),
        (2, 5, "response", None), (3, 240, "revisit", 1)]
    write_captures(pages.limit(0), f"{folder}-none")
    assert read_captures(spark, f"{folder}-none").count() == 0


def test_archives_of_the_newer_version(spark, scratch):
    # A made-up archive whose records state version 1.1; one payload quotes such a line.
    def record(kind, name, block):
        return (f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{name}>\r\nContent-Length: {len(block)}\r\n\r\n{block}\r\n\r\n")

    blocks = ["one", "the line WARC/1.1\r\nWARC-Type: response", "three"]
    data = "".join([record("warcinfo", "i", "made up"), *(record("response", i, "HTTP/1.1 200 OK\r\n\r\n" + b) for i, b in enumerate(blocks))])
    with gzip.open(f"{scratch}/a.warc.gz", "wb") as f:
        f.write(data.encode())
    found = read_captures(spark, scratch).collect()
    assert sorted(r["response"]["payload"].decode() for r in found) == sorted(blocks)


def test_fingerprints(spark):
    texts = [" ".join(words(i, 150)) for i in range(60)]
    edited = [t[:len(t) * 4 // 5] + " " + " ".join(words(i + 100, 30)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*zip(texts, edited, strict=True), (None, ""), ("", "same"), ("Zz", "zz ")], "text string, other string")
    both = with_fingerprints(docs, band_lexicon(docs), {"a": "text", "b": "other"})
    found = both.select("text", likeness(F.col("a"), F.col("b")).alias("near"), likeness(F.col("a"), F.col("a")).alias("own"),
                        fingerprint_text(F.col("a")).alias("fp"), fingerprint_text(F.col("b")).alias("fp_other")).collect()
    assert np.mean([r["near"] for r in found[:60]]) > 0.3 and all(r["own"] == 1 for r in found)
    assert found[62]["fp"] == found[62]["fp_other"] and len({r["fp"] for r in found[:60]}) == 60


def test_url_verdicts(spark):
    # Made-up sites.
    labelled = [(f"http://{w}.example.com/{i}", b) for w, b in (("spam-farm", True), ("city-news", False)) for i in range(8)]
    model = train_url_classifier(spark.createDataFrame(labelled, "url string, blocked boolean"))
    rules = spark.createDataFrame([("net/", "block"), ("example.net/en/", "allow")], "rule string, verdict string")
    urls = ["http://A.Example.NET/en/1?x", "http://example.net/de", "http://net", "http://best.spam-farm.example.com/1", None, "nothing",
            "http://internet/x", "http://city-news.example.com/2#f"]
    pages = spark.createDataFrame([(i, u, 0) for i, u in enumerate(urls)], "page_id long, url string, host int")
    found = judge_urls(pages, rules, model).orderBy("page_id").collect()
    assert [r["rule"] for r in found] == ["example.net/en/", "net/", None, None, None, None, None, None]
    assert [(r["host"], r["path"]) for r in found[:3]] == [("a.example.net", "/en/1"), ("example.net", "/de"), ("net", "")]
    assert [found[i]["verdict"] for i in (0, 1, 3, 7)] == ["allow", "block", "block", "allow"]
    assert (found[4]["host"], found[4]["path"]) == ("", "")


def brute_scores(texts, corpus, least_seen):
    """``n_words, score`` of each text, word by word, from counts over ``corpus``."""
    counted = [(t or "").lower().split() for t in corpus]
    single = Counter(w for t in counted for w in t)
    pairs = Counter(p for t in counted for p in zip([None, *t], t, strict=False))
    context = single + Counter(None for t in counted if t)
    for own in ((t or "").lower().split() for t in texts):
        logs = [math.log(pairs[p] / context[p[0]] if pairs[p] >= least_seen else BACKOFF * max(single[p[1]], 1) / sum(single.values()))
                for p in zip([None, *own], own, strict=False)]
        yield len(own), pytest.approx(np.mean(logs)) if own else None


@pytest.mark.parametrize("block_chars", [8_000_000, 40])
def test_language_model_matches_brute_force(spark, monkeypatch, block_chars):
    monkeypatch.setattr("supportlake.llm.language_model.BLOCK_CHARS", block_chars)
    texts = ["a b a b c", "A b d", "", None, "x", "b c", "b c", " ".join(words(3, 60))]
    other = ["a b", "c c c a b", None, " ".join(words(3, 40)), "b z"]
    docs, corpus = documents(spark, texts), documents(spark, other)
    for found, want in ((score_texts(docs), brute_scores(texts, texts, 2)), (score_texts(docs, corpus), brute_scores(texts, other, 1))):
        assert [(r["n_words"], r["score"]) for r in sorted(found.collect())] == list(want)
    assert score_texts(docs.limit(0)).count() == 0
    assert score_texts(documents(spark, ["a b"]), docs.limit(0)).count() == 1
