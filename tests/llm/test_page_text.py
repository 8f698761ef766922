"""Main texts of pages whose articles are known. All pages are made up for these tests."""

import random

from reelbase.llm import page_text

PAGE = """<!DOCTYPE html><html><head><title>{title}</title><style>p > b {{}}</style>
<script>if (a < b) document.write("<p>no</p>")</script></head><body class="has-sidebar">
<header><a href="/">Home</a><h2>{title}</h2></header><nav><ul><li><a>One</a><li><a>Two {word}</a></ul></nav>
<div class="cookie-notice"><p>We use cookies {word}</div>{article}
<section id="comments"><article class="comment"><p>First! {word}</p></article></section>
<form><label>Mail <input name="m"></label><button>Send</button></form><!-- <p>old</p> -->
<aside><h3>More</h3><p>{word}</p></aside><footer>&copy; {word}</footer></body></html>"""


def words(rng, n):
    return " ".join(f"w{rng.randrange(500)}" for _ in range(n))


def site(rng, host, n, wrap):
    """(url, html, main text) of pages that share a template with lines of its own."""
    for i in range(n):
        lines = [words(rng, rng.randrange(20, 40)) for _ in range(rng.randrange(2, 6))]
        body = "".join(f"<p>{line} &amp; <b>so</b>\n\ton" for line in lines)
        inner = f"<h1>Page&nbsp;{i}</h1><p>Read this article aloud</p>{body}<p>Thank you for reading"
        yield (f"https://{host}/{i}?a=b#c", PAGE.format(title=f"t{i}", word=words(rng, 2), article=wrap % inner),
               "\n".join([f"Page {i}", *(f"{line} & so on" for line in lines)]))


def texts(spark, rows):
    pages = spark.createDataFrame(
        [(i, url, html, "kept", "old") for i, (url, html) in enumerate(rows)],
        "page_id long, url string, html string, host string, TEXT string")
    got = page_text.with_main_text(pages.repartition(3))
    assert got.columns == ["page_id", "url", "host", "text"]
    found = sorted(got.collect(), key=lambda r: r["page_id"])
    assert all(r["host"] == "kept" for r in found) and len(found) == len(rows)
    return [r["text"] for r in found]


def test_lines_that_every_page_repeats_belong_to_the_template(spark):
    rng = random.Random(4)
    pages = [*site(rng, "a.example", 9, "<article>%s</article>"), *site(rng, "B.example:80", 8, "<div>%s</div>")]
    assert texts(spark, [(url, html) for url, html, _ in pages]) == [text for *_, text in pages]


def test_few_pages_and_copies_keep_their_lines(spark):
    rng = random.Random(5)
    pages = [*site(rng, "few.example", 3, "<main>%s</main>")]
    copies = [next(site(rng, "copies.example", 1, "<article>%s</article>"))] * 6
    got = texts(spark, [(url, html) for url, html, _ in pages + copies])
    for text, (*_, expected) in zip(got, pages + copies):
        title, *lines = expected.split("\n")
        assert text == "\n".join([title, "Read this article aloud", *lines, "Thank you for reading"])


def test_odd_pages(spark):
    rows = [(None, None), ("x", ""), ("//h.example/", "plain   text"), (None, "<p>a<br>b<p>c</p></p>d"),
            ("http://h.example", "<p>one <a href='>'>two</a> three &lt;four&gt; &amp five</p><p cla"),
            ("http://h.example", "<article><p><b>open<p>next</article><script>never closed <p>no</p>"),
            ("http://h.example", "<nav>only a menu</nav>"), ("http://h.example", "<p>" + "long " * 200_000)]
    assert texts(spark, rows) == [
        "", "", "plain text", "a b\nc\nd", "one two three <four> & five", "open\nnext", "",
        ("long " * 200_000).strip()]
    empty = spark.createDataFrame([], "url string, html string")
    assert page_text.with_main_text(empty).collect() == []
