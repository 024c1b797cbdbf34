"""Page extraction, URL verdicts and vector search on small made-up rows."""

import numpy as np
from pyspark.sql import functions as F

from panelscore.llm.extraction import extract_pages, leaf_blocks, train_field
from panelscore.llm.neighbours import nearest_vectors
from panelscore.llm.page_samples import MARK, sample_pages
from panelscore.llm.url_filter import NameModel, Rule, judge_urls


def test_field_labels_unseen_pages():
    pages = [leaf_blocks(page) for page in sample_pages(100, seed=77)]
    truth = [[int(MARK in b.text) for b in blocks] for blocks in pages]
    for blocks in pages:
        for b in blocks:
            b.text = b.text.replace(MARK, "").strip() or "."
    pairs = [(a, b) for own, found in zip(truth, train_field().decode(pages)) for a, b in zip(own, found)]
    assert np.mean([a == b for a, b in pairs]) > 0.98


def test_extraction_of_odd_pages(spark):
    page = (
        '<svg class="icon" viewBox="0 0 1 1"/><math/><nav><ul><li><a href="/">Home page</a></li></ul></nav><article><h1>Bread &amp; butter</h1><p>First  line<br>goes\n on.'
        "<p><b>Second &lt;one&gt;.</b><p>Here <svg><text>icon</text></svg><math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</article><script>var t='</p>'</script><footer>&copy; Someone</footer>"
    )
    rows = spark.createDataFrame([(1, page, "old"), (2, None, None), (3, "", ""), (4, "<", "x")], "page_id int, html string, text string")
    got = {r.page_id: (r.text, r.n_chars) for r in extract_pages(rows).collect()}
    text = "Bread & butter\nFirst line goes on.\nSecond <one>.\nHere x=2 holds."
    assert got[1] == (text, len(text)) and got[2] == ("", 0) and got[3] == ("", 0)


def test_longest_rule_wins(spark):
    urls = ["https://WWW.a.com/en/1", "http://a.com/en/1?x", "http://b.a.com/fr", "ftp://a.com", "no url", None, "x://casinobets.org/win"]
    pages = spark.createDataFrame([(k, u, "<title>plain words</title>", "z") for k, u in enumerate(urls)], "page_id int, url string, html string, host string")
    rules = [Rule("com", "/", "allow"), Rule("a.com", "/en/", "block"), Rule("www.a.com", "/en/", "allow")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got[0] == ("www.a.com", "/en/1", "www.a.com/en/", "allow")
    assert got[1] == ("a.com", "/en/1", "a.com/en/", "block")
    assert got[2] == ("b.a.com", "/fr", "com/", "allow")
    assert got[3] == ("a.com", "", None, "allow")
    assert got[4] == got[5] == ("", "", None, "allow")
    assert got[6] == ("casinobets.org", "/win", None, "block")


def test_joined_host_names_with_many_pages_are_split(spark):
    rows = [(f"https://{name}.org/{k}", f"<title>Plain words - {name}</title>") for name in ("casinobets", "dailynews") for k in range(40)]
    pages = spark.createDataFrame(rows, "url string, html string")
    verdicts = {(r.host, r.verdict) for r in judge_urls(pages, []).collect()}
    assert verdicts == {("casinobets.org", "block"), ("dailynews.org", "allow")}


def test_words_of_unwanted_sites_are_learned_from_titles(spark):
    rows = [(f"https://casino-bets{k}.org/", "<title>Bingo and gambling for all</title>") for k in range(15)]
    rows += [(f"https://garden-news{k}.org/", "<title>Tulips and roses for all</title>") for k in range(40)]
    rows += [("https://bingo-gambling.org/", "<title>Welcome</title>"), ("https://tulips-roses.org/", "<title>Welcome</title>")]
    got = {r.host: r.verdict for r in judge_urls(spark.createDataFrame(rows, "url string, html string"), []).collect()}
    assert (got["bingo-gambling.org"], got["tulips-roses.org"], got["garden-news3.org"]) == ("block", "allow", "allow")


def test_names_split_into_words():
    model = NameModel({"the": 50, "daily": 9})
    assert model.split("thedailynews") == ["the", "daily", "news"]
    assert model.split("onlinecasino") == ["online", "casino"]


def test_nearest_vectors_with_copies_and_odd_rows(spark):
    rng = np.random.default_rng(3)
    vectors = [list(map(float, v)) for v in rng.normal(size=(300, 8))]
    rows = [(k, v) for k, v in enumerate(vectors)] + [(1000 + k, vectors[7]) for k in range(40)]
    odd = [(2000, None), (2001, [0.0] * 8), (2002, [None] * 8), (2003, [float("nan")] * 8), (2004, [float("inf")] * 8), (None, vectors[0])]
    frame = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    got = nearest_vectors(frame, F.col("vec_id") % 10 == 0, nearest=5, share=30.0, block_rows=128)
    found = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    ids, matrix = np.array([k for k, _ in rows]), np.array([v for _, v in rows])
    for k in range(len(rows)):
        if ids[k] % 10 == 0:
            order = sorted((-round(float(s), 9), i) for i, s in zip(ids, matrix @ matrix[k]) if i != ids[k])
            assert found[ids[k]] == [i for _, i in order[:5]]
    assert set(found) == {i for i in ids if i % 10 == 0}
