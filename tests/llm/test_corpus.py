import base64
import hashlib
import os
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from sonarch.llm.jobs import piece_ids_of_documents
from sonarch.llm.packing import pack_documents, plan_best_fit, sequences
from sonarch.llm.piece_matching import encode_pieces
from sonarch.llm.warc import read_archives, write_archives
from sonarch.llm.wrapper import Node, extract_text, induce_wrappers, main_text, merge, parse

TEXTS = [None, "", "a", "Don't stop, Straße! ½ x²", "日本語 🙂 ok\n\n two  spaces", "word " * 700, "y" * 300, "<|endoftext|> ▁ z", "Don't stop, Straße! ½ x²"]


@pytest.fixture(scope="module")
def folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_packed_sequences_give_back_all_ids(spark, folder):
    from tokenizers import Tokenizer

    file = os.path.join(folder, "word_bpe_49k.json")
    docs = spark.createDataFrame([*enumerate(TEXTS)], "doc_id long, text string")
    packed = pack_documents(docs, file, length=64, with_ids=True).cache()
    rows = sorted(packed.collect(), key=lambda r: (r.doc_id, r.piece))
    for k, text in enumerate(TEXTS):
        ids = Tokenizer.from_file(file).encode(text or "", add_special_tokens=False).ids + [0]
        own = [r for r in rows if r.doc_id == k]
        assert b"".join(r.ids for r in own) == np.array(ids, "<u4").tobytes()
        assert [r.start for r in own] == [*range(0, len(ids), 64)] and all(r.ids_crc32 == zlib.crc32(r.ids) for r in own)
    whole = {r.sequence_id: r.ids for r in sequences(packed).collect()}
    assert all(whole[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)] == r.ids for r in rows)
    assert sum(map(len, whole.values())) == 4 * sum(r.length for r in rows) and max(map(len, whole.values())) <= 256
    assert pack_documents(docs.limit(0), file).count() == 0


def test_plan_fills_every_slot_once():
    histogram = {9: 3, 6: 5, 4: 7, 3: 2, 1: 11}
    plan, opened = plan_best_fit(histogram, 10)
    used = np.zeros((opened, 10), int)
    for size, count in histogram.items():
        for rank in range(count):
            _, first_rank, each, first, offset = [r for r in plan.tolist() if r[0] == size and r[1] <= rank][-1]
            start = offset + (rank - first_rank) % each * size
            used[first + (rank - first_rank) // each, start : start + size] += 1
    assert used.max() == 1 and opened == -(-sum(k * n for k, n in histogram.items()) // 10)


def test_pieces_equal_the_library(spark, folder):
    from sentencepiece import SentencePieceProcessor

    file = os.path.join(folder, "piece_bpe_32k.model")
    rows = encode_pieces(spark.createDataFrame([*enumerate(TEXTS)], "doc_id long, text string"), file, with_ids=True).collect()
    model = SentencePieceProcessor(model_file=file)
    assert all(np.frombuffer(r.ids, "<u4").tolist() == model.encode(TEXTS[r.doc_id] or "") and r.round_trip for r in rows) and len(rows) == len(TEXTS)


def test_job_returns_the_piece_ids(spark, folder, tmp_dir):
    spark.createDataFrame([*enumerate(TEXTS)], "doc_id long, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    rows = piece_ids_of_documents(spark, tmp_dir).collect()
    assert len(rows) == len(TEXTS) and all(len(r.ids) == 4 * r.n_tokens and zlib.crc32(r.ids) == r.ids_crc32 for r in rows)


def _page(nav, body):
    return f'<html><body><nav><a href="/">{nav}</a></nav><div class="x">Always here</div><div><h1>T &amp; {nav}</h1><p>{body}<br>end<p>more</div></body>'


def test_wrapper_drops_constant_nodes_and_frame(spark):
    pages = [(k, f"http://h.example/{k}", _page(k, f"text {k} " * 9)) for k in range(6)] + [(10, None, None), (11, "http://[bad", "<p>alone</p><footer>f</footer>")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    text = {r.page_id: r.text for r in extract_text(table, induce_wrappers(table)).collect()}
    assert text[3] == "T & 3\n\n" + ("text 3 " * 9).strip() + " end\n\nmore" and text[10] == "" and text[11] == "alone"
    assert extract_text(table.limit(0), induce_wrappers(table.limit(0))).count() == 0


@pytest.mark.parametrize("host", ["http://h.example/", None])
def test_pages_with_and_without_an_article_share_a_host(spark, host):
    bodies = [f"<article><p>text {k}</p></article><div>beside</div>" if k % 2 else f"<div><p>text {k}</p></div>" for k in range(8)]
    table = spark.createDataFrame([(k, host and f"{host}{k}", b) for k, b in enumerate(bodies)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_text(table, induce_wrappers(table)).collect()} == {k: f"text {k}" for k in range(8)}


@pytest.mark.parametrize("page", [
    '<body class="single no-sidebar"><p>text</p></body>',
    '<body class="search"><p>text</p><div class="wide Sidebar">frame</div></body>',
    '<div class="content-with-comments"><p>text</p></div><div id="comments">frame</div>',
    '<div class="search"><div><article class="share"><p>text</p></article></div></div><div class="related"><article>frame</article></div>',
    '<div class="widget"><main><p>text</p><section class="comments"><p>frame</p></section></main></div>',
    '<article><p>text</p><div class="comments"><article>frame</article></div></article>',
])
def test_class_names_never_hide_the_article(page):
    assert main_text(page, None) == "text"


@pytest.mark.parametrize("tag", ["<img alt=Bob's>", "<img alt=Bob's title='a > b'>", "<img alt = \"it's > that\">", "<img src=/x?a='b>", "<img it's>", "<img alt='>"])
def test_only_quotes_around_a_value_hide_a_tag_end(tag):
    # made-up markup, some of it malformed
    assert main_text(f"<p>{tag}It is here and don\"t stop</p><p>more</p>", None) == "It is here and don\"t stop\n\nmore"


def test_articles_keep_a_heading_that_they_share(spark):
    pages = [(k, f"http://h.example/{k}", f"<div>Always here</div><article><h2>Summary</h2><p>text {k} and more</p><aside>frame</aside></article>") for k in range(8)]
    table = spark.createDataFrame([(*page, "x", "y") for page in pages], "page_id long, url string, html string, host string, wrapper string")
    assert {r.page_id: r.text for r in extract_text(table, induce_wrappers(table)).collect()} == {k: f"Summary\n\ntext {k} and more" for k in range(8)}


@pytest.mark.parametrize("page", [
    "<nav>frame</nav><form><article><p>text</p></article></form><form>frame</form>",
    "<form><nav>frame</nav><div><p>text</p></div></form>",
    "<div>" * 3000 + "<p>text",
    "<p>text</p><script>İ</SCRIPT>",
    "<b>İ</b><script>hidden</SCRIPT><p>text</p>",
])
def test_odd_markup_keeps_the_text(page):
    wrapper = Node.unpack(parse(page)[0].pack())
    merge(wrapper, parse(page)[0])
    assert main_text(page, None).endswith("text") and "frame" not in main_text(page, wrapper) and wrapper.seen == 2


def test_tags_without_an_end_take_time_in_proportion():
    for page in ("<a " * 200_000, "<a " * 200_000 + 'b=">"', "<!x" * 200_000, "<p>" + "<a b='" * 200_000):
        start = time.process_time()
        parse(page)
        assert time.process_time() - start < 5


def test_archives_round_trip_and_repeat_exactly(spark, tmp_dir):
    html = ["<p>é</p>", None, "same" * 50, "", "same" * 50, "last", "same" * 50]
    pages = spark.createDataFrame([(7 * k, None if k == 2 else f"http://x.example/ä b/{k}", h) for k, h in enumerate(html)], "page_id long, url string, html string")
    first = write_archives(pages, f"{tmp_dir}/a", shard_bytes=1500, file_bytes=600)
    again = write_archives(pages.repartition(5), f"{tmp_dir}/b", shard_bytes=1500, file_bytes=600)
    assert sorted(first.collect()) == sorted(again.collect()) and first.count() > 2
    rows = {r.page_id: r for r in read_archives(spark, f"{tmp_dir}/a", with_html=True).collect()}
    for k, h in enumerate(html):
        h, holder = h or "", 7 * [x or "" for x in html].index(h or "")
        assert rows[7 * k].payload_digest == base64.b32encode(hashlib.sha1(h.encode()).digest()).decode()
        assert (rows[7 * k].payload_bytes, rows[7 * k].refers_to) == (len(h.encode()), None if holder == 7 * k else holder)
        assert rows[7 * k].html == (h if holder == 7 * k else None)
    reader = read_archives(spark, f"{tmp_dir}/a")
    assert reader.rdd.getNumPartitions() == first.count() and reader.select(F.spark_partition_id()).distinct().count() > 1
    write_archives(pages.limit(0), f"{tmp_dir}/c")
    assert read_archives(spark, f"{tmp_dir}/c").count() == 0


def test_pages_without_an_id_are_archived_too(spark, tmp_dir):
    pages = [(1, "http://x.example/", "a"), (None, "http://x.example/", "a"), (None, "http://x.example/", "a"), (None, None, None), (None, None, "b" * 900)]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), tmp_dir, shard_bytes=1500)
    rows = read_archives(spark, tmp_dir, with_html=True).collect()
    assert sorted(((r.page_id, r.url, r.html) for r in rows), key=str) == sorted(((k, u, h or "") for k, u, h in pages), key=str)
