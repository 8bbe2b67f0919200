"""Corpus operators on small tables with odd rows, against plain Python versions."""

from __future__ import annotations

import itertools
import math
import os
import re

import pytest
import tiktoken
from pyspark.sql import functions as F

from postsift.llm import decontamination, extraction, language, licences, mixing, tokens, toxicity, urls

COLUMNS = "doc_id bigint, text string, lang string, source string, n_words int, score string, sections int"
LONG = "alpha beta gamma delta " * 5_000
# Texts made up for the tests: null, empty, blank, no letters, repeated rows, ties, a very long one.
TEXTS = [
    None, "", " \n\t", "123 !!", "One two three four five", "one TWO three four five", "Caf\u00e9 \U0001f600 caf\u00e9",
    "Released under the MIT License. Mit license", LONG, LONG + "end", "word", "word", "a b c d e f g h i j k l m n o p q r s t u v",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 3}" if i % 4 else None, 9, "own", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[-1:], COLUMNS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def test_licences(docs, no_docs):
    found = licences.find_licences(docs).collect()
    assert len(found) == len(TEXTS) + 1
    for row in found:
        words = _words(row["text"])
        places = [i for i in range(len(words)) if words[i : i + 2] == ["mit", "license"]]
        assert row["n_words"] == len(words) and [m["word"] for m in row["mentions"]] == places
        assert 0 <= row["score"] <= 1 and (row["score"] > 0) == bool(places)
    assert licences.find_licences(no_docs).count() == 0


def test_benchmark_windows(spark, docs, no_docs, monkeypatch):
    items = [(1, "c d e f g h i j k l m n o p q"), (2, "three FOUR"), (2, "three FOUR"), (3, None), (4, ""), (5, "gamma"), (None, "word")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    windows = {}
    for item, text in items:
        words = _words(text)
        for i in range(max(1, len(words) - 12) if words and item else 0):
            windows.setdefault(tuple(words[i : i + 13]), set()).add(item)
    for block in (decontamination.BLOCK_CHARS, 10):
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
        rows = decontamination.find_benchmark_text(docs, benchmark).collect()
        assert len(rows) == len(TEXTS) + 1
        for row in rows:
            words, hit, owners = _words(row["text"]), set(), set()
            for i in range(len(words)):
                for size in {len(w) for w in windows}:
                    if found := windows.get(tuple(words[i : i + size])) if i + size <= len(words) else None:
                        hit |= set(range(i, i + size))
                        owners |= found
            assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(hit), sorted(owners))
            assert {i for s in row["spans"] for i in range(s["start"], s["end"])} == hit
    assert decontamination.find_benchmark_text(no_docs, benchmark).count() == 0
    assert decontamination.find_benchmark_text(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_benchmark_word_one_above_the_largest_in_the_documents():
    windows = decontamination.Windows([(1, "a b"), (2, "c")], 13)
    n_words, spans, items = decontamination._shard([b"a b"], windows)
    assert (n_words.tolist(), spans.to_pylist(), items.to_pylist()) == ([2], [[{"start": 0, "end": 2}]], [[1]])


def test_language_and_backoff(docs, no_docs, spark):
    known = [(i, t, g) for i, (t, g) in enumerate([("the house and the garden", "en"), ("das haus und der garten", "de")] * 5)]
    model = language.fit_languages(spark.createDataFrame(known, "doc_id bigint, text string, lang string"))
    asked = spark.createDataFrame([(0, "the garden"), (1, "hausgarten"), (2, "12 !"), (3, None)], "doc_id bigint, text string")
    assert [r["lang_pred"] for r in language.predict_languages(asked, model).orderBy("doc_id").collect()] == ["en", "de", "und", "und"]
    rows = language.predict_languages(docs, model).collect()
    assert len(rows) == len(TEXTS) + 1 and all(0 <= r["score"] <= 1 for r in rows)
    nothing = language.fit_languages(no_docs)
    assert {r["lang_pred"] for r in language.predict_languages(docs, nothing).collect()} == {"und"}


def test_languages_without_spaces_and_with_few_texts_are_learned(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAINING_ROWS", 300)
    # Sentences made up for the test; no run of Japanese text comes twice.
    known = [(f"the house number {i} and the garden", "en") for i in range(3_000)]
    known += [(x, "ja") for x in ("私は学校に行きます。", "彼は本を読みます。", "今日は雨が降ります。", "母は料理を作ります。")]
    table = spark.createDataFrame([(i, *x) for i, x in enumerate(known)], "doc_id bigint, text string, lang string")
    model = language.fit_languages(table)
    asked = spark.createDataFrame([(0, "兄は手紙を書きます。"), (1, "a garden and a house")], "doc_id bigint, text string")
    assert [r["lang_pred"] for r in language.predict_languages(asked, model).orderBy("doc_id").collect()] == ["ja", "en"]


def test_languages_stay_right_after_unseen_words_are_forgotten(monkeypatch):
    model = language.LanguageModel([("en", "garden", 9), ("de", "garten", 9)], [("en", "th", 9), ("de", "ch", 9), ("en", "e", 5), ("de", "e", 5)])
    # Words made up for the test; none of them is known.
    texts = [f"{'th' if i % 2 else 'ch'}{chr(97 + i % 26)}{chr(97 + i // 26)}".encode() for i in range(600)]
    expected = language._classifier(model)(texts)
    monkeypatch.setattr(language, "REMEMBERED", 20)
    assert language._classifier(model)(texts + texts) == [x + x for x in expected]


def test_held_out_accuracy(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").dropna()
    found = language.document_languages(spark, sf001).where("held_out").join(truth, "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count()
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    judged = toxicity.document_toxicity(spark, sf001).where("held_out").join(labels, "doc_id")
    assert judged.where("toxic = 0 and predicted = 1").count() == 0
    assert judged.where("toxic = predicted").count() >= 0.95 * judged.count()


def test_groups_are_not_toxic_by_name(docs, no_docs):
    # Sentences made up for the test: insults in the training texts mostly hit one group.
    texts = [b"you muslim idiot"] * 20 + [b"the muslim family came"] * 2 + [b"the christian family came"] * 40 + [b"what an idiot"] * 5
    toxic = [1] * 20 + [0] * 42 + [1] * 5
    fair, plain = (toxicity.ToxicityModel(texts, toxic, same_score=x) for x in (1.0, 0.0))
    gap = lambda m: abs(m.weights[b"muslim"] - m.weights[b"christian"])
    assert gap(fair) < 0.5 * gap(plain)
    assert fair.scores([b"muslim family", b"you idiot"]).round().tolist() == [0, 1]
    assert toxicity.score_toxicity(docs, fair).count() == len(TEXTS) + 1
    assert toxicity.score_toxicity(docs, toxicity.ToxicityModel([], [])).where("score >= 0.5").count() == 0


def test_mix(docs, no_docs):
    rows = mixing.mix_documents(docs).collect()
    assert len(rows) == len(TEXTS) + 1
    size = {r["doc_id"]: r["size"] for r in rows}
    assert all(size[i] == len((t or "").encode().split()) for i, t in enumerate(TEXTS))
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix_documents(docs).collect()))
    assert mixing.mix_documents(no_docs).count() == 0


def test_small_sources_meet_their_targets_in_a_large_mix(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLOTS", 1 << 10)  # blocks of a large source are longer than the small sources
    sizes = {"a": [4_000] * 1_000, "b": [500] * 4, "c": [1], "d": [70] * 10, "e": [0]}
    rows = [(i, "w " * n, s) for i, (s, n) in enumerate((s, n) for s, x in sizes.items() for n in x)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mix = mixing.mix_documents(docs).groupBy("source_size").agg(F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()
    assert len(mix) == len(sizes)
    for row in mix:
        assert row["taken"] == pytest.approx(row["target"], rel=0.01), row


def test_tokens_of_lines_add_up(spark, docs, no_docs):
    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY))
    more = docs.union(spark.createDataFrame([(50, "a\n\n\nb  \n c\n", "en", None, 1, "", 1)], COLUMNS))
    for rule in ("start", "end"):
        for row in tokens.count_tokens(more, ranks, rule=rule).collect():
            lines = (row["text"] or "").splitlines(keepends=True)
            assert [s["n_bytes"] for s in row["sections"]] == [len(x.encode()) for x in lines]
            assert sum(s["n_tokens"] for s in row["sections"]) == row["n_tokens"]
    assert tokens.count_tokens(no_docs, ranks).count() == 0


def test_tokens_are_those_of_a_direct_encoding(spark, sf0001):
    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY))
    plain = tiktoken.Encoding("plain", pat_str=tokens.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    for row in tokens.count_tokens(texts, ranks).collect():
        # Each token counts for the line that its first byte is in.
        line, expected = 0, [0] * len(row["sections"])
        for token in plain.encode_ordinary(row["text"] or ""):
            expected[line] += 1
            line += plain.decode_single_token_bytes(token).count(b"\n")
        assert [s["n_tokens"] for s in row["sections"]] == expected


def test_tokens_of_very_long_white_space(spark):
    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY))
    encoder = tokens.Encoder(ranks)
    plain = tiktoken.Encoding("plain", pat_str=tokens.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for before, run, after in itertools.product(("", "a", "b."), (" " * 20_000, "\n" * 20_001, " \u3000\t" * 7_000), ("", "word", "\x1f", "?")):
        assert encoder.encode(before + run + after) == plain.encode_ordinary(before + run + after)
    texts = [" " * 5_000_000, "\n" * 1_000_000 + "x", "a" + " " * 1_000_000 + "b"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    rows = rows.unionAll(spark.sql("select 3, cast(x'61ff0a62' as string)"))
    found = {r["doc_id"]: r for r in tokens.count_tokens(rows, ranks, keep=["doc_id"]).collect()}
    assert [sum(s["n_bytes"] for s in found[i]["sections"]) for i in range(4)] == [5_000_000, 1_000_001, 1_000_002, 6]
    assert all(found[i]["n_tokens"] == sum(s["n_tokens"] for s in found[i]["sections"]) > 0 for i in range(4))


def test_main_text(spark):
    page = (
        "<head><title>T</title></head><nav><li>menu</li></nav><div class='cookie-notice'>ok?</div><article><h1>A &amp; B</h1>"
        "<p><b>One  two<br>three<p>Four<script>x='</p>'</script></article><section id=comments><p>Nice!</section><footer>f</footer>"
    )
    plain = "<div class=top>Site {0}</div><div class=body><p>Text {1}</p><p>More {1}</p></div>"
    rows = [(1, "http://a.b/1", page, "x"), (1, "http://a.b/1", page, "x"), (2, None, None, "x"), (3, "nohost", "", "x")]
    rows += [(10 + i, "http://c.d/", plain.format("", i), "x") for i in range(6)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    found = extraction.extract_main_text(pages).collect()
    texts = {r["page_id"]: r["text"] for r in found}
    assert len(found) == len(rows)
    assert texts[1] == "A & B\nOne two three\nFour" and texts[2] == texts[3] == ""
    assert texts[12] == "Text 2\nMore 2"  # the line that is the same on all pages is the site's
    assert extraction.extract_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize(
    "page",
    [
        "<html class=no-ads><body class='right-sidebar'><div><p>Whole text</div><div class=sidebar>Menu",
        "<body class=nav-open><article><p>Whole text</article>",
        "<div>Site</div><div class='page right-sidebar'><article><p>Whole text</article><div class=sidebar>Menu</div></div>",
        "<div class=has-sidebar><main class=no-ads><p>Whole text</main></div>",
        "<div class=sidebar><article>Teaser</article></div><article><p>Whole text</article><div class=comments><article>Nice",
    ],
)
def test_names_of_the_layout_hide_no_text(page):
    assert extraction.main_text(page, extraction.slot_roles(extraction.page_wrapper(page))) == "Whole text"


def _texts_of_a_host(spark, pages: list[str]) -> list[str]:
    rows = spark.createDataFrame([(i, "http://a.b/", p) for i, p in enumerate(pages)], "page_id int, url string, html string")
    return [r["text"] for r in extraction.extract_main_text(rows.repartition(3)).orderBy("page_id").collect()]


def test_text_of_the_site_is_left_out_and_copies_count_once(spark):
    article = "<article><h1>Title {0}</h1><p>Story {0}</p><p>Subscribe to our site today.</p></article>"
    assert _texts_of_a_host(spark, [article.format(i) for i in range(20)]) == [f"Title {i}\nStory {i}" for i in range(20)]
    # One page without the line doesn't make it the others' own.
    more = [article.format(i) for i in range(20)] + ["<article><p>Another story</article>"]
    assert _texts_of_a_host(spark, more) == [f"Title {i}\nStory {i}" for i in range(20)] + ["Another story"]
    # A few articles may well share a passage, and copies of one page say nothing about the site.
    few = [article.format(i) for i in range(4)]
    assert _texts_of_a_host(spark, few) == [f"Title {i}\nStory {i}\nSubscribe to our site today." for i in range(4)]
    copies = ["<div><p>Only</p><p>text</p></div>"] * 12
    assert _texts_of_a_host(spark, copies) == ["Only\ntext"] * 12


def test_layout_names_around_a_page_without_articles_hide_nothing(spark):
    pages = [f"<div class=right-sidebar><p>Text {i}</p><div class=sidebar>Menu {i}</div></div>" for i in range(8)]
    assert _texts_of_a_host(spark, [*pages, "<div class=notice>Cookies?</div>"]) == [f"Text {i}" for i in range(8)] + [""]


def test_very_long_and_unclosed_pages(spark):
    long = "<article>" + "".join(f"<p>Line {i}" for i in range(100_000)) + "</article>"
    texts = _texts_of_a_host(spark, ["<div>" * 100_000 + "deep", long])
    assert texts == ["deep", "\n".join(f"Line {i}" for i in range(100_000))]


def test_entropy_of_a_whole_address(spark):
    texts = ["", "a", "aab", "http://é.de/?q=%20" + "x" * 500 + "yz" * 400, "\\$.*$"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", urls._entropy(F.col("t")).alias("e")).collect()
    for r in rows:
        shares = [r["t"].count(c) / len(r["t"]) for c in set(r["t"])]
        assert r["e"] == pytest.approx(-sum(x * math.log2(x) for x in shares))


def test_url_rules(spark):
    cases = {
        "https://WWW.Example.org/es/1?x#y": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org": ("example.org", "", None, None),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "x://a.com/fr/?q=://b.org/": ("a.com", "/fr/", "com/fr/", "allow"),
        "http://a.com/de/": ("a.com", "/de/", "com/de/", "block"),
        "nothing": ("", "", None, None),
    }
    pages = spark.createDataFrame([(u, 1) for u in [*cases, None]], "url string, host int")
    for row in urls.judge_urls(pages).collect():
        host, path, rule, verdict = cases.get(row["url"], ("", "", None, None))
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == verdict if verdict else row["verdict"] in ("allow", "block")
    assert urls.judge_urls(pages.limit(0)).count() == 0


def test_suffix_statistics_of_frequent_and_rare_suffixes(spark, monkeypatch):
    monkeypatch.setattr(urls, "FREQUENT", 0.2)
    hosts = ["a.x.com"] * 6 + ["b.com", "x.com", "", "y.org"]
    addresses = spark.createDataFrame([(h, "/", f"{h}{i}", i) for i, h in enumerate(hosts)], "host string, path string, address string, i int")
    shares = {"x.com": 0.7, "b.com": 0.1, "": 0.1, "y.org": 0.1}
    suffixes = spark.createDataFrame([(k, v, v, 1 - v) for k, v in shares.items()], "suffix string, share double, suffix_seen double, suffix_blocked double")
    found = urls._with_suffix_statistics(addresses, suffixes)
    assert found.columns == [*addresses.columns, "suffix_seen", "suffix_blocked"]
    expected = {i: shares[".".join(h.split(".")[-2:])] for i, h in enumerate(hosts)}
    assert {r["i"]: r["suffix_seen"] for r in found.collect()} == expected
    assert all(r["suffix_blocked"] == 1 - r["suffix_seen"] for r in found.collect()) and found.count() == len(hosts)


def test_page_columns_named_like_features_stay(spark):
    rows = [(f"http://{h}/{p}/{i}", i, "mine") for i in range(20) for h, p in (("a.com", "fr"), ("b.com", "de"), ("c.net", "x"))]
    pages = spark.createDataFrame(rows, "url string, length int, suffix string")
    found = urls.judge_urls(pages).select("url", "length", "suffix", "verdict").collect()
    assert sorted(tuple(r)[:3] for r in found) == sorted(rows)
    assert {r["verdict"] for r in found if "/fr/" in r["url"]} == {"allow"}


def test_toxicity_learns_the_same_from_the_essence_of_a_text():
    # Sentences made up for the test.
    texts = [f"You muslim idiot {i % 7}! Muslim, idiot." for i in range(30)] + [f"The christian family {i % 7} came. Gay men?\nmen" for i in range(40)]
    texts = [t.encode() for t in texts] + [b"", b" "]
    toxic = [1] * 30 + [0] * 42
    whole, short = toxicity.ToxicityModel(texts, toxic), toxicity.ToxicityModel([toxicity.essence(t) for t in texts], toxic)
    assert whole.weights.keys() == short.weights.keys()
    assert [short.weights[w] for w in whole.weights] == pytest.approx(list(whole.weights.values()), abs=1e-6)
    long = b" ".join(b"w%d" % i for i in range(300_000)) + b". A muslim." * 50_000
    assert len(toxicity.essence(long)) < 50_000
