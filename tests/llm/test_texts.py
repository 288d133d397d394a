"""Fingerprints, quality bands, toxicity and page texts on small rows."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from chirpwork.llm import fingerprints as fp
from chirpwork.llm import page_text, quality_bands, toxicity
from tests.conftest import data_dir
from tests.llm.rows import no_documents, odd_documents, prose


def marks(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = fp.fingerprint_texts(df, ["id"]).select("id", "exact", fp.fingerprint_string().alias("f"), fp.counters().alias("c"))
    return got


def test_fingerprint_ignores_paragraph_order_and_adds_up(spark):
    a, b, c = prose(1, 50), prose(2, 50), prose(3, 50)
    rows = {r.id: r for r in marks(spark, [f"{a}\n{b}", f"{b}\n{a}", a, b, f"{a}\n{c}", f"{a}\n{b}\n{b}", None, ""]).collect()}
    assert rows[0].f == rows[1].f and rows[6].f == rows[7].f
    assert len({r.f for r in rows.values()}) == 6
    assert rows[0].exact == [(x + y) % 2**32 for x, y in zip(rows[2].exact, rows[3].exact)]
    assert rows[0].c == [x + y for x, y in zip(rows[2].c, rows[3].c)]


def test_likeness_follows_shared_text(spark):
    text = prose(5, 400)
    same = marks(spark, [text, text[: len(text) * 3 // 4] + prose(6, 100), prose(7, 400), None, ""])
    other = same.select(F.col("id").alias("id2"), F.col("c").alias("c2"))
    near = {(r.id, r.id2): r.n for r in same.join(other).select("id", "id2", fp.likeness("c", "c2").alias("n")).collect()}
    assert near[0, 0] == 1 and near[3, 4] == 1 and near[0, 3] == 0
    assert near[0, 1] == pytest.approx(0.75, abs=0.12) and near[0, 2] < 0.3


def test_likeness_survives_an_inserted_first_word(spark):
    text = prose(8, 400)
    a, b = marks(spark, [text, f"First {text}"]).orderBy("id").collect()
    pair = spark.createDataFrame([(a.c, b.c)], "a array<long>, b array<long>")
    assert pair.select(fp.likeness("a", "b")).first()[0] > 0.95


def plain_repeats(words):
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    return len({i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)})


def test_repeated_words_match_a_plain_count():
    rng = random.Random(3)
    for n in [0, 1, 2, 3, 4, 10, 60]:
        for _ in range(30):
            words = rng.choices([b"a", b"b", b"c"], k=n)
            assert quality_bands.repeated_words(words) == plain_repeats(words)


def test_quality_refuses_repetitive_and_random_text():
    compress = zstandard.ZstdCompressor(level=3).compress
    rng = random.Random(1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    noise = " ".join("".join(rng.choices(letters, k=40)) for _ in range(200))
    # One passage over and over, with a new word in every second place, repeats no window of three words.
    dull = " ".join(f"the{i % 7}same{'x' * 30} {i}" for i in range(1200))
    verdicts = [quality_bands.assess(t, compress, quality_bands.Limits())[5:7] for t in (prose(2, 900), noise, dull)]
    assert verdicts == [(False, True), (False, False), (False, False)]


def test_word_statistics_match_a_plain_count():
    rng = random.Random(8)
    for _ in range(300):
        text = "".join(rng.choices(["a", "é", "\U0001f600", "#", "<", " ", "\t", "\n", "\n", "\x0b", "\u2003"], k=rng.randrange(80)))
        words = re.findall("[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
        found = quality_bands.assess(text, zstandard.ZstdCompressor(level=3).compress, quality_bands.Limits())
        symbols, copies = len(re.findall("[#*$%&|<>]", text)), sum(x in lines[:i] for i, x in enumerate(lines))
        assert found[:5] == (len(words), sum(map(len, words)), symbols, copies, plain_repeats(words))


def test_fitted_limits_tell_good_from_bad_held_out_documents(spark):
    docs = spark.read.parquet(f"{data_dir('0.1')}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir('0.1')}/labels.parquet")
    limits = quality_bands.fit_limits(docs, labels.filter("doc_id % 2 = 0"))
    held_out = quality_bands.assess_quality(docs, limits).join(labels.filter("doc_id % 2 = 1"), "doc_id")
    kept = {r.quality: r for r in held_out.groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("all"), F.avg(F.when(~F.col("base_failed"), F.col("kept").cast("int"))).alias("passed")
    ).collect()}
    assert kept[0]["all"] < 0.25 and kept[1]["passed"] > 0.97
    usual = quality_bands.fit_limits(docs, labels.limit(0))
    assert usual.low == quality_bands.Limits().low


def test_limits_are_fitted_on_every_labelled_text(spark):
    # Made-up texts: few of them are long, and their length has limits of its own only if all of them count.
    long = F.repeat(F.lit("word "), 200)
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 600 == 0, long).otherwise(F.lit("short")).alias("text"))
    limits = quality_bands.fit_limits(docs, docs.select("doc_id", F.lit(1).alias("quality")))
    low, high = limits.at(1024)
    assert 0 < low < high < 0.05


def test_quality_of_odd_rows(spark):
    docs = odd_documents(spark)
    rows = quality_bands.assess_quality(docs).collect()
    assert len(rows) == docs.count() and quality_bands.assess_quality(no_documents(spark)).count() == 0
    empty = next(r for r in rows if r.doc_id == 4)
    assert (empty.n_words, empty.word_chars, empty.base_failed, empty.kept) == (0, 0, True, False)
    kept = quality_bands.keep_quality(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(r.doc_id) for r in rows if r.kept)


def labelled(spark, n=400):
    """Made-up labels: two words stand for an insult and a threat; threats come with insults."""
    rng, docs, labels = random.Random(4), [], []
    for i in range(n):
        insult, threat = i % 4 == 0, i % 8 == 0
        words = prose(i, 80).split() + ["grumblefoot"] * insult + ["oryouwillsee"] * threat
        rng.shuffle(words)
        docs.append((i, " ".join(words)))
        labels.append((i, int(insult), int(threat)))
    return (
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(labels, "doc_id long, insult int, threat int"),
    )


def test_toxicity_chain_on_held_out_documents(spark):
    docs, labels = labelled(spark)
    chain = toxicity.train_toxicity(docs, labels.filter("doc_id < 300"), ["insult", "threat"])
    got = toxicity.score_toxicity(docs.filter("doc_id >= 300"), chain, ["insult", "threat"]).join(labels, "doc_id").collect()
    assert len(got) == 100
    assert sum((r.p_insult > 0.5) == r.insult for r in got) >= 98
    assert sum(r.rejected == bool(r.threat) for r in got) >= 98
    assert len(chain[1].earlier) == 1


def test_toxicity_of_odd_rows_and_one_sided_labels(spark):
    docs, labels = labelled(spark, 60)
    clean = toxicity.train_toxicity(docs, labels.select("doc_id", F.lit(0).alias("toxic")), ["toxic"])
    odd = odd_documents(spark)
    assert toxicity.drop_toxic(odd, clean).count() == odd.count()
    assert toxicity.score_toxicity(no_documents(spark), clean, ["toxic"]).count() == 0
    none = toxicity.train_toxicity(docs, labels.limit(0), ["insult"])
    assert toxicity.predict(none, "grumblefoot")[0] < 0.01


def test_chain_feeds_earlier_probabilities_on():
    texts = [{"a"} if i % 2 else {"b"} for i in range(80)]
    labels = np.array([[i % 2, i % 2] for i in range(80)])
    first, second = toxicity.fit_chain(texts, labels)
    assert second.earlier[0] > 0 and first.earlier == []


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a><li>More</ul></nav><div class="ad">Buy</div><div class="x">Every page says this</div>
<div class="body"><h1>News &amp; {n}</h1><p>First  <b>bold</b>
text {n}<br>goes on<p>Second&nbsp;{m}</div><section id="comments"><p>Nice!</section><form><p>Mail</form>
<footer>&copy; us</footer></body></html>"""


def test_page_text_drops_marked_and_repeated_branches(spark):
    pages = [(i, f"http://site.example/{i}", PAGE.format(n=i, m=i * 7)) for i in range(30)]
    odd = [(100, None, None), (101, "no url", ""), (102, "http://[bad/", "<p>a<p>b</i></div>c"), (102, "http://[bad/", "<p>a<p>b</i></div>c")]
    odd.append((None, "http://one.example/", "<main><p>" + "long " * 50_000 + "</main>"))
    df = spark.createDataFrame(pages + odd, "page_id long, url string, html string").withColumn("site", F.lit(1))
    rows = page_text.extract_main_text(df).collect()
    got = {r.page_id: r.text for r in rows}
    assert len(rows) == 35 and got[3] == "News & 3\nFirst bold text 3 goes on\nSecond 21"
    assert got[100] == got[101] == "" and got[102] == "a\nb\nc" and len(got[None]) == 249_999
    assert all(r.n_chars == len(r.text) for r in rows)
    assert page_text.extract_main_text(df.limit(0)).count() == 0


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ('<div class="content no-sidebar"><p>a</div>', "a"),
        ('<article class="post category-social has-comments"><h2 id="search">a</h2><p>b</article>', "a\nb"),
        ('<div class="banner"><main><section id="search"><h2>a</h2><p>b</section></main></div>', "a\nb"),
        ('<article><p>a</article><div class="comments"><article class="comment"><h3>b</h3><p>c</article></div>', "a"),
        ("<html><head><title>T</title><h1>a</h1><p>b</head></html>", "a\nb"),
        ("<head><title>T</title>a <b>b</b>", "a b"),
        ('<main><article><p>a</article><div id="comments" class="comments-area"><h2>2 thoughts</h2><p>b</div></main>', "a"),
        ('<main><h1>a</h1><p>b<div class="related"><h3>More</h3><p>c</div></main>', "a\nb"),
        ('<p>a <span class="ad">buy <b>b</b></span>c <a class="advert">d<p>e', "a c\ne"),
        ("".join(f'<div class="{c}">{c}</div>' for c in "ad-slot comment-section user-comments post-comments cookie-notice sidebar-left".split()), ""),
        ('<p>a<div class="wide sidebar"><h3>b</h3></div><div id="cookie-banner">c</div><div role="search">d</div>', "a"),
    ],
)
def test_only_whole_names_mark_asides_and_never_the_main_text(html, text):
    assert page_text.main_text(html, set()) == text


def test_deeply_nested_pages_are_read_in_time_and_whole():
    page = "<main>" + "<div class='a'>x" * 5000 + "<p>end"
    start = time.perf_counter()
    text = page_text.main_text(page, {"/nav", "/main/div.a/div.b"})
    assert time.perf_counter() - start < 1 and text == "x\n" * 5000 + "end"


def test_page_text_drops_a_repeated_block_inside_main(spark):
    page = '<main><h2>Summary</h2><p>Text {}</p><div class="x"><p>Get our letter</p></div><table><tr><td>Yes</td><td>{}</td></table></main>'
    rows = [(i, "http://a.example/", page.format(i, i)) for i in range(20)]
    rows += [(i, "http://b.example/", "<main><p>A copied page</p></main>") for i in range(20, 40)]
    rows += [(i, "http://b.example/", f"<main><div>Text {i}</div></main>") for i in range(40, 60)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_main_text(df).collect()}
    assert got[3] == "Summary\nText 3\nYes\n3" and got[20] == "A copied page" and got[40] == "Text 40"
