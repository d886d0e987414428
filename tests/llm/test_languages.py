import os
import time

from pyspark.sql import functions as F

from trafficlens.llm import languages


def test_visible_text():
    html = "<html><style>p{}</style><p>one<b>two</b><!-- no --><nav><a>no</a></nav> three <script>no"
    assert languages.visible_text(html).split() == ["one", "two", "three"]


def test_text_of_long_pages_with_open_markup():
    began = time.process_time()
    assert languages.visible_text("<!-- a --><p>b" + "<!-- c" * 100_000).startswith(" ") and languages.visible_text("<" + "a" * 500_000)
    assert languages.visible_text("x <!-- y --> <!-- z <b>w</b>").split() == ["x", "<!--", "z", "w"]
    assert time.process_time() - began < 5


def test_pages_with_and_without_declaration(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    pages = spark.read.parquet(f"{root}/pages.parquet")
    model = languages.train(spark.read.parquet(f"{root}/documents.parquet"))
    truth = {r.page_id: r.lang for r in pages.select("page_id", F.regexp_extract("html", 'lang="(..)"', 1).alias("lang")).collect()}
    for html in (F.col("html"), F.regexp_replace("html", 'lang="..', 'lang="xx')):
        rows = languages.identify(pages.withColumn("html", html), *model).collect()
        assert len(rows) == len(truth) and sum(truth[r.page_id] == r.lang for r in rows) > 0.98 * len(rows)


def test_odd_rows(spark):
    texts = spark.createDataFrame([("the of and " * 9, "en"), ("der die und " * 9, "de"), (None, "de"), ("x", None)], "text string, lang string")
    rows = [(1, None, None), (1, "", ""), (None, "http://a.de/x", "<p>die und der"), (4, "a", "the of and " * 9000)]
    pages = spark.createDataFrame([(*r, "k") for r in rows], "page_id long, url string, html string, host string")
    found = languages.identify(pages, *languages.train(texts)).collect()
    assert len(found) == 4 and {r.page_id: r.lang for r in found}[4] == "en" and all(0 < r.probability <= 1 for r in found)
    assert languages.identify(pages.limit(0), *languages.train(texts)).count() == 0
    assert {r.lang for r in languages.identify(pages, *languages.train(texts.limit(0))).collect()} == {None}
