"""The stages one after another, and the extraction of main text from pages."""

import re

import corpus_pipeline
import pytest
from newsdesk.llm import html_extraction
from newsdesk.llm.page_layouts import _Page
from pyspark.sql import functions as F


def test_stages_keep_clean_documents_once(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    long_enough = docs.where(F.size(F.split(F.trim("text"), r"\s+")) >= 60).join(labels.where("quality = 1"), "doc_id").select("doc_id")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, left = left, stage(spark, left, sf001).cache()
        assert left.columns == docs.columns and left.exceptAll(before).isEmpty()
        if name.startswith("quality"):
            assert long_enough.join(left, "doc_id", "left_anti").count() <= 0.03 * long_enough.count()
    solid = [re.sub(r"\s", "", r.text) for r in left.select("text").collect()]
    assert len(solid) == len(set(solid)) > 300
    pieces = corpus_pipeline.run(spark, sf001)
    assert pieces.select("doc_id").distinct().count() == left.count()


def test_stages_take_an_empty_and_an_odd_table(spark, data_root):
    odd = spark.read.parquet(f"{data_root}/odd/documents.parquet").withColumn("mark", F.lit(1))
    for docs in (odd, odd.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, docs, f"{data_root}/odd").count() <= (docs.count() or 0) * 50


PAGE = """<!DOCTYPE html><html><head><title>No</title><script>var a="<p>no</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></li><li><a href="/x">News</a></li></ul></nav><div class="ad">Buy now, today only.</div>
<article><h1>A  title &amp; more</h1><p>First <b>bold</b>text, with a sentence that goes on.<p>Second&nbsp;paragraph &#233;t&eacute;,
over two lines, and it is long enough.</article><div class="comments"><div class="comment"><p>I do not agree, sorry.</p></div></div>
<footer>&copy; someone"""


def test_main_text_of_pages(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (None, "u", "<![x[ broken <p <<b>>"), (4, "u", PAGE.replace("First", "word " * 50_000))]
    got = {r.page_id: r for r in html_extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1].text == "A title & more First boldtext, with a sentence that goes on. Second paragraph été, over two lines, and it is long enough."
    assert got[1].n_chars == len(got[1].text) and got[2].text == got[3].text == "" and got[4].n_chars > 249_000 and len(got) == 5


SENTENCE = "The council met on Monday, and it agreed on a new plan for the harbour."
LAYOUTS = [
    (f'<nav><a href="/">Home</a></nav><article><header><h1>A new plan</h1></header><p>{SENTENCE}</p><p>{SENTENCE}</p></article>', f"A new plan {SENTENCE} {SENTENCE}"),
    (f'<article><header><h1>A new plan</h1></header><p>{SENTENCE}</p></article>', f"A new plan {SENTENCE}"),
    (f'<nav><ul><li><a href="/">Home</a></li></ul></nav><article><h1>Plan</h1><p>{SENTENCE}</p><figure><img src="a.jpg"><figcaption>The harbour in May</figcaption></figure>'
     f'<p>{SENTENCE}</p></article><footer>All rights reserved</footer>', f"Plan {SENTENCE} The harbour in May {SENTENCE}"),
    (f'<article><h1>Costs</h1><p>{SENTENCE}</p><table><tr><th>Year</th><th>Cost</th></tr><tr><td>2025</td><td>12</td></tr><tr><td>2026</td><td>15</td></tr></table>'
     f'<p>{SENTENCE}</p></article><footer><p>Contact us</p></footer>', f"Costs {SENTENCE} Year Cost 2025 12 2026 15 {SENTENCE}"),
    (f'<div class="menu"><a href="/">Home</a></div><article><h1>Plan</h1><p>The har<img src="dot.gif">bour. {SENTENCE}</p></article>', f"Plan The harbour. {SENTENCE}"),
]


def test_main_text_of_hand_written_layouts(spark):
    rows = [(k, "u", f"<html><head><title>t</title></head><body>{body}</body></html>") for k, (body, _) in enumerate(LAYOUTS)]
    got = {r.page_id: r.text for r in html_extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {k: text for k, (_, text) in enumerate(LAYOUTS)}


def test_main_text_of_unseen_layouts():
    model, right = html_extraction.trained_model(), 0
    for seed in range(50_000, 50_200):
        page = html_extraction.Page(_Page(seed).html())
        wanted = " ".join("".join(text for node, text in page.pieces if page.main[node]).split())
        right += page.text(model.log_odds(page.features())) == wanted
    assert right >= 160


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_main_text_equals_the_article_of_real_pages(spark, data_root, table):
    pages = spark.read.parquet(f"{data_root}/{table}/pages.parquet")
    for row in html_extraction.extract_main_text(pages).join(pages.select("page_id", "html").distinct(), "page_id").collect():
        article = re.search("<article>(.*?)</article>", row.html or "", re.S)
        if article and "&" not in article[1]:
            assert row.text == " ".join(re.sub("<[^>]+>", "", re.sub("</?(p|h1|br)>", " ", article[1])).split())
