import random
import time

from pyspark.sql import functions as F

from recordforge.llm.html_text import align, extract_text, main_texts, match_trees, parse, shape_of


def page(i, body, boxed=True):
    inner = f"<article>{body}</article>" if boxed else f"<div>{body}</div>"
    return (f"<html><head><title>T{i}</title><script>var t='</p>';</script></head><body><nav><ul><li>Menu {i}<li>Home</ul></nav>"
            f"<div>Welcome to our site</div><div class='top-ad'>Buy {i}</div>{inner}<form>Mail <input></form>"
            f"<section id=comments><p>Nice {i}</section><div>All rights reserved</div><footer>{i}</footer></body></html>")


def test_template_and_marked_parts_go_and_content_stays():
    bodies = [f"<h1>Title {i}</h1><p>First &amp; <b>bold</b>\n text {i}<br>next<p>Second {i * 7}<p>Follow us!</p>" for i in range(20)]
    for boxed in (True, False):
        for i, text in enumerate(main_texts([page(i, b, boxed) for i, b in enumerate(bodies)])):
            assert text == f"Title {i}\nFirst & bold text {i} next\nSecond {i * 7}"


def test_names_that_only_contain_a_marking_word_keep_their_text():
    html = ("<body class='single no-sidebar'><main id=search><div class='has-banner'><article class='post comments comments-open'><p>Story"
            "</article></div></main><div class='site-footer'>Imprint</div></body>")
    assert main_texts([html]) == ["Story"]


def test_all_articles_and_the_headline_before_them_are_kept():
    html = ("<h2>Site</h2><main><h1>Headline</h1><p>Teaser</p><article><p>Part one</article><article><p>Part two, longer</article>"
            "<h2>More</h2></main><aside><article>Other</article></aside>")
    assert main_texts([html]) == ["Headline\nPart one\nPart two, longer"]


def test_copies_of_one_article_are_not_a_template():
    assert set(main_texts([page(i, "<p>One story</p><p>Its end</p>") for i in range(20)])) == {"One story\nIts end"}


def test_alignment_is_the_largest_match():
    a, b = parse("<ul><li>x<li>y<li>z</ul><p>end"), parse("<p>start<ul><li>y<li>z<li>new</ul><p>end")
    assert [(x.text, y.text) for x, y in align(a, b) if x.text == y.text] == [("end", "end"), ("z", "z"), ("y", "y")] or \
        {(x.text, y.text) for x, y in align(a, b)} >= {("y", "y"), ("z", "z"), ("end", "end")}


def test_odd_pages(spark):
    dice = random.Random(2)
    rows = [(i, f"http://a.example/{i}", page(i, f"<p>Text {dice.random()}")) for i in range(300)]
    odd = [(1000, None, "<p>no url"), (None, "http://a.example/n", None), (1, "http://a.example/1", ""), (1001, "odd", "<div>" * 3000 + "deep"),
           (1002, "http://b.example", "<p>cut &quo"), (1003, "http://b.example", "w " * 200_000)]
    pages = spark.createDataFrame(rows + odd, "page_id long, url string, html string").selectExpr("*", "1 AS text", "2 AS host")
    got = extract_text(pages).collect()
    assert len(got) == len(rows) + len(odd)
    texts = {(r["page_id"], r["url"]): r["text"] for r in got}
    assert all(texts[i, f"http://a.example/{i}"].startswith("Text 0.") for i in range(2, 300))
    assert texts[1000, None] == "no url" and texts[None, "http://a.example/n"] == "" and texts[1001, "odd"] == "deep"
    assert texts[1002, "http://b.example"].startswith("cut &quo") and len(texts[1003, "http://b.example"]) == 399_999
    assert extract_text(pages.limit(0)).count() == 0


def test_scripts_and_menus_below_many_levels_are_no_content():
    deep = "<div>" * 110
    html = f"{deep}<nav>Menu</nav><script>run()</script><p>Story<button>Like</button> goes on</p>" + "</div>" * 110 + "<p>End"
    assert main_texts([html]) == ["Story goes on\nEnd"]
    assert main_texts([f"<p>Before</p>{deep}<article>Story</article>"]) == ["Story"]


def test_a_heading_that_articles_share_stays():
    pages = [f"<p>Site</p><h1>Title {i}</h1><h2>Summary</h2><p>Text {i}</p><p>Imprint</p>" for i in range(10)]
    assert main_texts(pages) == [f"Title {i}\nSummary\nText {i}" for i in range(10)]


def brute_match(x, y):
    """Size of the largest match of two trees by trying every order-preserving choice of children."""
    if x.tag != y.tag or bool(x.text) != bool(y.text):
        return 0
    if x.text:
        return 1 + (x.text == y.text)

    def best(i, j):
        if i == len(x.children) or j == len(y.children):
            return 0
        w = brute_match(x.children[i], y.children[j])
        return max(best(i + 1, j), best(i, j + 1), w and w + best(i + 1, j + 1))

    return 1 + best(0, 0)


def test_alignment_equals_trying_all_matches():
    dice = random.Random(5)

    def html(depth=0):
        return "".join(f"<p>{dice.choice('abc')}</p>" if depth == 2 or dice.random() < 0.6 else f"<{(tag := dice.choice(['div', 'ul']))}>{html(depth + 1)}</{tag}>"
                       for _ in range(dice.randint(0, 4)))

    for _ in range(300):
        a, b = parse(html()), parse(html())
        shapes = {}
        assert match_trees(shape_of(a, set("abc"), shapes), shape_of(b, set("abc"), shapes), {})[0] == brute_match(a, b)


def test_very_long_pages():
    pages = ["<p>Site</p>" + "".join(f"<div><h3>{i} {n}</h3><p>Text {i} {n * 7}</p>More</div>" for n in range(5000)) + "<p>Imprint</p>" for i in range(6)]
    start = time.monotonic()
    texts = main_texts(pages)
    assert time.monotonic() - start < 60
    assert all(len(text.split("\n")) == 14_999 and text.startswith(f"{i} 0\n") for i, text in enumerate(texts))


def test_a_large_host_is_spread_over_tasks(spark):
    pages = spark.range(3000).selectExpr("id AS page_id", "concat('http://one.example/', id) AS url", "concat('<p>Text ', id) AS html")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    join = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tasks = extract_text(pages).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", join)
    assert len(tasks) > 4 and sum(r["count"] for r in tasks) == 3000
