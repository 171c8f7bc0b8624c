import html
import random
import re
import time

from depotlens.llm.html_content import ContentWeights, best_region, extract_articles, main_text

#: A made-up page with all that may surround an article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="home">
<header class="site-header"><a href="/">Site name and a slogan</a></header><nav><ul><li>Menu</li></ul></nav>
<div id="cookie-notice"><p>We use cookies, and this text about them is rather long for a notice.</p></div>
<div class="content"><h1>Tea &amp; c&eacute;r&#233;mony</h1><p>First <b>bold</b> words,<br>next line &lt;here&gt;.
<p>Second   paragraph<!-- not this --> with <a href="x">a link</a> in it.</p><script>var t="</p>";</script>
<div class="ad">Buy now</div><ul><li>One item of a list</li></ul></div>
<form><p>Your name</p></form><section class="comments"><h2>Comments</h2><p>I liked this article a lot, thank you so much!</p></section>
<aside>More</aside><footer>&copy; 2020</footer></body></html>"""
TEXT = "Tea & cérémony\n\nFirst bold words, next line <here>.\n\nSecond paragraph with a link in it.\n\nOne item of a list"


def test_surroundings_are_left_out():
    assert main_text(PAGE, ContentWeights()) == TEXT


def test_names_of_wrappers_do_not_count():
    words = "Words of the article. " * 20
    text = words.strip()
    for page in (
        f'<body class="no-sidebar"><p>{words}</p></body>',
        f'<body><form action="x"><p>{words}</p><div class="search">Find</div></form></body>',
        f'<div class="search-page"><nav>{"Menu " * 99}</nav><article><p>{words}</p></article></div>',
    ):
        assert main_text(page, ContentWeights()) == text
    comments = f'<article><p>{words}</p></article><div id="comments"><article class="comment">{"I agree. " * 400}</article></div>'
    assert main_text(comments, ContentWeights()) == text


def test_one_word_of_a_name_removes_nothing_from_an_article():
    weights = ContentWeights({".search": -2.0, ".related": -2.0, "blockquote": -1.0})
    page = """<nav>Menu</nav><article><p>Start.</p><section class="search-trees"><p>Trees.</p></section>
    <div class="ad-slot">Buy</div><blockquote class="related-quote">Quote.</blockquote></article>"""
    assert main_text(page, weights) == "Start.\n\nTrees.\n\nQuote."


def test_elements_end_where_html_ends_them():
    lists = '<ul><li class="share">Share<li>One<ul><li>Two</ul><li>Three</ul><dl><dt class="ad">Buy<dd>Four</dl>'
    table = '<table><tr class="promo"><td>Now<tr><td class="ad">Buy<td>Five</table>'
    assert main_text(f"<article>{lists}{table}</article>", ContentWeights()).split() == ["One", "Two", "Three", "Four", "Five"]
    inline = '<article><p>Some <span class="ad">Buy <span>it</span> now</span>more<b class="ad">!</b>. <p>End</article>'
    assert main_text(inline, ContentWeights()) == "Some more.\n\nEnd"


def test_deep_pages_take_no_longer_than_flat_ones():
    deep = "".join(f'<div class="{"ab"[i % 2] * (i % 97)} sidebar">word ' for i in range(50_000))
    begin = time.process_time()
    assert main_text(f"<article>{'<div>' * 50_000}text</article>", ContentWeights()) == "text"
    main_text(deep, ContentWeights())
    assert time.process_time() - begin < 10


def test_best_region_equals_a_search_over_all_regions():
    rng = random.Random(5)
    for size in [*range(9)] * 60:
        gains = [rng.randint(-6, 6) for _ in range(size)]
        gaps = [-rng.randint(0, 4) for _ in range(size)]

        def total(begin, end):
            return sum(gains[begin:end]) + sum(gaps[begin + 1:end])

        most = max((total(i, j) for i in range(size) for j in range(i + 1, size + 1)), default=0)
        assert total(*best_region(gains, gaps)) == max(most, 0)


def test_broken_and_empty_pages():
    assert main_text(None, ContentWeights()) == main_text("", ContentWeights()) == main_text("<p>", ContentWeights()) == ""
    assert main_text("plain text a < b", ContentWeights()) == "plain text a < b"
    assert main_text("<p>cut <b class='x", ContentWeights()).startswith("cut")
    assert main_text("<p>" + "word " * 100_000, ContentWeights()) == ("word " * 100_000).strip()


def test_articles_of_the_sample_pages(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")
    source = {r.page_id: r.html for r in pages.collect()}
    rows = extract_articles(pages).collect()
    assert len(rows) == len(source)
    for r in rows:
        article = re.search("<article>(.*)</article>", source[r.page_id], re.S)[1]
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", " ", b) if "<br>" in b else re.sub("<[^>]*>", "", b)).split()) for b in re.split("</?(?:p|h1)>", article)]
        assert r.text == "\n\n".join(b for b in blocks if b)


def test_odd_tables(spark):
    pages = spark.createDataFrame([(1, None, None, 5), (1, None, None, 5), (2, "u", PAGE, 5)], "page_id long, url string, html string, text int")
    assert sorted((r.page_id, r.text) for r in extract_articles(pages).collect()) == [(1, ""), (1, ""), (2, TEXT)]
    assert extract_articles(pages.limit(0)).count() == 0
