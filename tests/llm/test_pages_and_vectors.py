"""Web archives, main text, piece encoding and vector searches against plain versions."""

from __future__ import annotations

import base64
import hashlib
import json
import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from churnscope.llm import main_text, partition_search, piece_transducer, product_search, web_archive

PAGES = "page_id long, url string, html string, payload string"


def pages(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], PAGES)


def archived(spark, given, folder):
    files = web_archive.build_index(web_archive.write_archive(given, folder), folder)
    return files, web_archive.look_up(given, files)


def test_archive_returns_every_page(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_CAPTURES", 7)
    rng = random.Random(1)
    rows = [(i, f"http://{rng.choice('abc')}.example.org/{rng.randrange(40)}?q=é", f"<p>{rng.randrange(60)} é\r\n\r\nWARC/1.1</p>") for i in range(200)]
    rows += [(200, "http://hot.example.org/", f"<p>{i}</p>") for i in range(50)]
    rows += [(2**60 + i, f"http://b.example.org/{i % 2}", "<p>Large ids</p>") for i in (3, 1, 2)]
    rows += [(300, None, None), (301, "", ""), (302, "http://[broken", "x" * 300_000), (None, "http://a.example.org/1", "own")]
    _, found = archived(spark, pages(spark, rows), scratch_dir)
    found = found.collect()
    assert sorted((r.page_id or -1) for r in found) == sorted((r[0] or -1) for r in rows)
    first = {}
    for i, _, html in rows:
        first[html or ""] = min(i if i is not None else 2**63, first.get(html or "", 2**63))
    payloads = {i: (html or "") for i, _, html in rows if i != 200}
    for r in found:
        if r.page_id not in payloads:
            continue
        payload = payloads[r.page_id]
        assert r.payload_bytes == len(payload.encode())
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload.encode()).digest()).decode()
        revisit = r.page_id is not None and first[payload] != r.page_id
        assert (r.record_type, r.refers_to) == (("revisit", first[payload]) if revisit else ("response", None))


@pytest.mark.parametrize("names", ["abc", "cab", "bca", "cba"])
def test_files_that_end_with_the_same_address_are_all_found(tmp_path, names):
    keys = [["a", "b", "h"], ["h", "h"], ["h", "z"]]
    files = []
    for name, inside in zip(names, keys, strict=True):
        path = tmp_path / name
        path.with_suffix(".directory").write_text(json.dumps([(key, at, 1) for at, key in enumerate(inside)]))
        files.append({"first": inside[0], "last": inside[-1], "path": str(path)})
    in_order = web_archive.in_order(sorted(files, key=lambda file: file["path"]))
    found = [(key, names.index(path[-1]), at) for key, path, at, _ in web_archive.find_blocks(iter("bhz"), in_order)]
    # A block that ends with the key may be followed by more of it.
    assert found == [("b", 0, 1), ("b", 0, 2), ("h", 0, 2), ("h", 1, 0), ("h", 1, 1), ("h", 2, 0), ("h", 2, 1), ("z", 2, 1)]


def test_keys_keep_unusual_ports():
    urls = ["http://a.b.org/x", "http://a.b.org:80/x", "https://a.b.org:443/x", "http://a.b.org:8080/x?q", "http://a.b.org:port/x"]
    assert [web_archive.sort_key(u) for u in urls] == ["org,b,a)/x"] * 3 + ["org,b,a:8080)/x?q", "http://a.b.org:port/x"]


def test_addresses_of_spark_connectors():
    given = ["s3a://bucket/a://b", "s3://bucket/x", "hdfs://host/x", "/tmp/s3a", "file:/tmp/x"]
    assert [web_archive.arrow_address(x) for x in given] == ["s3://bucket/a://b", *given[1:]]


def test_look_up_reads_only_what_is_asked(spark, scratch_dir):
    rows = [(i, f"http://site{i % 50}.example.org/{i}", f"page {i}") for i in range(500)]
    files, _ = archived(spark, pages(spark, rows), scratch_dir)
    asked = pages(spark, [(None, "http://site7.example.org/7", ""), (None, "http://none.example.org/", "")])
    assert [(r.page_id, r.payload) for r in web_archive.look_up(asked, files).collect()] == [(7, b"page 7")]
    assert archived(spark, pages(spark, rows).limit(0), f"{scratch_dir}/none")[1].count() == 0


ARTICLE = "<article><h1>A &amp; B</h1><p>First <b>long</b> paragraph of the\n article, with text.<p>Second&nbsp;one<br>goes on.</article>"


@pytest.mark.parametrize(
    "html",
    [
        f"<html><head><title>T</title></head><body><nav><a href=1>x</a></nav>{ARTICLE}<footer>f</footer>",
        f"<div class='sidebar'>side</div><div id=main>{ARTICLE}</div><div class=\"cookie-notice\">We use cookies and more</div>",
        f"<script>var a = '<p>no</p>'</script><form><p>name</p></form>{ARTICLE}<section id=comments><p>I do not agree at all</p></section>",
        f"<!-- <p>hidden</p> --><header>Site</header><main>{ARTICLE}</main><aside>more</aside><div class=ad>Buy this now</div>",
    ],
)
def test_only_the_article_is_left(html):
    assert main_text.main_text(html) == "A & B First long paragraph of the article, with text. Second one goes on."


@pytest.mark.parametrize("name", ["layout has-sidebar", "no-header", "elementor-widget-theme-post-content", "page comments-open"])
@pytest.mark.parametrize("inner", [ARTICLE, ARTICLE.replace("article>", "div>").replace("h1>", "h2>")])
def test_wrappers_named_after_the_layout_keep_the_article(name, inner):
    rest = "<div class='sidebar'><p>Side text</p></div><div id='comments'><p>I agree</p></div>"
    for page in (f"<div class='{name}'>{inner}{rest}</div>", f"<div class='{name}'>{inner}</div><footer>f</footer>"):
        assert main_text.main_text(page) == "A & B First long paragraph of the article, with text. Second one goes on."


@pytest.mark.parametrize(
    "broken", ["<a ", "<a \"", "<a '\"> ", "</b></div>", "<div>", "<div class=sidebar>", "<!-- ", "<p><script", "<", "<i class=\"x>"]
)
def test_long_broken_pages_take_little_time(broken):
    started = time.process_time()
    main_text.main_text(ARTICLE + broken * (1_000_000 // len(broken)))
    main_text.main_text(broken * (1_000_000 // len(broken)) + ARTICLE)
    assert time.process_time() - started < 60


def test_stray_tags_and_quotes_change_nothing():
    wanted = "A & B First long paragraph of the article, with text. Second one goes on."
    for before in ("</div></section>", "<img alt='it's>", "<div></p></div>", "<a <a <a href=x></a>", "1 < 2 <", "<!-- > -->"):
        assert main_text.main_text(f"<nav>{before}</nav>{ARTICLE}</footer>") == wanted
    assert main_text.main_text(f"{ARTICLE}<!-- never closed") == wanted


def test_no_pages_and_large_ids(spark):
    given = pages(spark, [(2**60 + 1, None, "<p>é</p>"), (None, "u", None)])
    assert sorted(map(repr, map(tuple, main_text.extract_main_text(given).collect()))) == ["(1152921504606846977, None, 'é', 1)", "(None, 'u', '', 0)"]
    assert main_text.extract_main_text(given.limit(0)).collect() == []


def test_other_text_longer_than_the_article_stays_out():
    # Made-up comments.
    comments = "<section id=comments>" + "<article class=comment><p>I do not agree with any of this at all.</p></article>" * 9 + "</section>"
    others = [comments, *(f"<div class={x}><p>{'Buy this now. ' * 20}</p></div>" for x in ("ad", "sidebar", "cookie-notice"))]
    for page in [f"{ARTICLE}{x}" for x in others] + [f"<div class=has-sidebar>{x}{ARTICLE}</div>" for x in others[1:]]:
        assert main_text.main_text(page) == "A & B First long paragraph of the article, with text. Second one goes on."


@pytest.mark.parametrize(
    "before",
    [
        "<script>for(i=0;i<n;i++){f(i)}</script>",
        "<script>if (a<b && c) { x = '<!--' }</script >",
        "<head><script>while(i<n){i++}</script><style>/* <!-- */</style></head><body>",
        "<SCRIPT>s = \"</scripts>\" + '<p title=\"'</SCRIPT><svg><style>a<b</style><text>no</text></svg>",
    ],
)
def test_scripts_end_at_their_closing_tag(before):
    found = main_text.main_text(f"{before}{ARTICLE}<script>g()</script>")
    assert found == "A & B First long paragraph of the article, with text. Second one goes on."


def test_captions_go_with_what_is_around_them():
    figure = "<figure><img src=x><figcaption>A caption</figcaption></figure>"
    found = main_text.main_text(f"{ARTICLE.replace('</article>', figure + '</article>')}<aside>{figure.replace('A', 'No')}</aside>")
    assert found == "A & B First long paragraph of the article, with text. Second one goes on. A caption"


def test_odd_pages_have_a_text(spark):
    given = pages(spark, [(1, "u", None), (1, "u", ""), (None, None, "a < b"), (4, "u", "<p>" * 3000 + "deep"), (5, "u", "<p a='x>y")])
    rows = main_text.extract_main_text(given).collect()
    assert [(r.text, r.n_chars) for r in rows][:4] == [("", 0), ("", 0), ("a < b", 5), ("deep", 4)]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_library_encoder(spark, data_root, model_path):
    texts = [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text").collect()]
    texts += ["", None, "  two  spaces ", "日本 😀 naïve\n\n\tx", "Inc., etc... 3.14", "a,b.c", "word " * 3000, "Contents " + "." * 100_000 + " 5", ",." * 500 + "x"]
    texts += texts[-1:]
    given = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_pieces int")
    rows = {r.doc_id: r for r in piece_transducer.encode_documents(given, model_path).collect()}
    library = SentencePieceProcessor(model_file=model_path)
    assert piece_transducer.encode_documents(given.limit(0), model_path).collect() == []
    for i, text in enumerate(texts):
        assert np.frombuffer(rows[i].ids, "<i4").tolist() == library.encode(text or "")
        assert rows[i].round_trip


def vector_rows(spark, n=900, width=12):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(n, width)).round(2)
    x[100:160] = x[100]
    rows = [(i, [float(v) for v in x[i]]) for i in range(n)]
    odd = [(2000, None), (2050, [0.0] * width), (2100, [None] * width), (2150, [float("nan")] * width), (2200, [1.0]), (None, rows[0][1]), rows[5]]
    return x, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def test_largest_products_are_exact(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(product_search, "LEAF_ROWS", 16)
    x, given = vector_rows(spark)
    rows = product_search.largest_products(given, F.col("vec_id") % 50 == 0, 5, scratch_dir).collect()
    scaled = np.vstack([np.floor(256 * x), np.zeros(x.shape[1])]).astype(int)
    ids = [*range(len(x)), 2050]
    wanted = []
    for q in range(len(ids)):
        if ids[q] % 50 == 0:
            best = sorted((-int(scaled[q] @ scaled[i]), ids[i]) for i in range(len(ids)) if i != q)[:5]
            wanted += [(ids[q], rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in rows) == wanted


def test_products_of_huge_components(spark, scratch_dir):
    rows = [(0, [1e308, -1e200]), (1, [1e308, 1.0]), (2, [-1e308, 0.0]), (3, [1.0, 0.0])]
    given = spark.createDataFrame([(*r, 9) for r in rows], "vec_id long, embedding array<double>, score int")
    found = product_search.largest_products(given, F.col("vec_id") == 0, 3, scratch_dir).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(1, 2**63 - 1), (3, 2**63 - 1), (2, -(2**63))]


def test_nearest_neighbours_reach_their_recall(spark, scratch_dir):
    x, given = vector_rows(spark)
    rows = partition_search.nearest_neighbours(given, F.col("vec_id") % 100 == 0, 10, scratch_dir).collect()
    found = {(r.query_id, r.vec_id): r.score for r in rows}
    hits = 0
    for q in range(0, len(x), 100):
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(len(x)), distance)) if i != q][:10]
        hits += sum((q, i) in found for i in best)
    assert hits >= 0.9 * 90
    assert len(rows) == 90
    assert all(s == pytest.approx(np.sqrt(((x[a] - x[b]) ** 2).sum()), rel=1e-14) for (a, b), s in found.items())


def test_largest_products_stay_when_all_rows_occur_twice(spark, scratch_dir):
    _, given = vector_rows(spark)
    once = given.where("vec_id < 60").dropDuplicates(["vec_id"])
    one, two = (
        sorted(product_search.largest_products(x.coalesce(1), F.col("vec_id") % 50 == 0, 5, f"{scratch_dir}/{i}").collect())
        for i, x in enumerate([once, once.union(once)])
    )
    assert len(one) == 10
    assert one == two


@pytest.mark.parametrize(("rows", "k"), [(20, 5), (150, 200)])
def test_small_tables_give_all_the_neighbours_they_have(spark, scratch_dir, rows, k):
    x, given = vector_rows(spark, 200)
    found = partition_search.nearest_neighbours(given.where(F.col("vec_id") < rows), F.col("vec_id") % 50 == 0, k, scratch_dir).collect()
    wanted = []
    for q in range(0, rows, 50):
        distance = np.sqrt(((x[:rows] - x[q]) ** 2).sum(axis=1))
        wanted += [(q, int(i)) for i in np.lexsort((np.arange(rows), distance)) if i != q][:k]
    assert sorted((r.query_id, r.vec_id) for r in found) == sorted(wanted)


def test_a_block_of_repeated_rows_gives_as_many_neighbours():
    x = np.random.default_rng(6).normal(size=(40, 4))
    ids, query = np.arange(40), (np.array([3]), x[3:4])
    twice = np.repeat(ids, 2), np.repeat(x, 2, axis=0)
    assert list(partition_search.nearest(query, twice, 5)) == list(partition_search.nearest(query, (ids, x), 5))


@pytest.mark.parametrize("search", [product_search.largest_products, partition_search.nearest_neighbours])
def test_searches_take_empty_and_tiny_tables(spark, scratch_dir, search):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert search(empty, F.lit(True), 3, f"{scratch_dir}/a").count() == 0
    two = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 0.0])], "vec_id long, embedding array<float>")
    assert sorted((r.query_id, r.vec_id) for r in search(two, F.lit(True), 3, f"{scratch_dir}/b").collect()) == [(1, 2), (2, 1)]
