from depotlens.llm.url_rules import judge_urls

RULES = [
    ("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/en/x", "block"),
    ("example.com", "/de/", "block"), ("org", "/fr/", "allow"), ("org", "/fr/", "block"),
]
URLS = [
    None, "", "no scheme/en/", "http://x.net", "http://x.net/", "https://Example.NET/en/1?x=/de/", "http://a.example.net/en/x9",
    "http://badexample.net/en/", "http://example.com/de", "http://www.example.com/de/#a", "http://org/fr/", "http://é.org/fr/é",
    "ftp://m.example.com/de/://", "http://net/" + "a" * 50_000, "http://a.example.net/en/y\nz", "://", "http://.net/",
    "http://" + "a." * 100_000 + "example.net/en/x", "http://" + "." * 1_000 + "org/fr/",
]


def plain(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1].split("#")[0].split("?")[0]
        host, slash, path = rest.partition("/")
        host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path
    fits = [
        (len(h + p), h + p, v)
        for h, p, v in RULES
        if host and (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_sweep_matches_a_plain_search(spark):
    urls = URLS * 2
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    rows = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rules, buckets=3).collect()}
    assert rows == {i: plain(u) for i, u in enumerate(urls)}


def test_empty_tables_and_repeated_pages(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://x.net/")], "page_id long, url string")
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert judge_urls(pages.union(pages), rules).count() == 2
    assert judge_urls(pages, rules.limit(0)).first().rule is None
