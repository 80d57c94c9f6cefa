import re

from spoofscope.llm.url_filter import Rule, judge_urls

RULES = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1")]
URLS = [
    ("https://Example.ORG/es/4", "example.org", "/es/4", "example.org/es/", "block"),
    ("https://a.b.example.org/en/15?x=/es/#y", "a.b.example.org", "/en/15", "example.org/en/1", "block"),
    ("https://example.org/en/25", "example.org", "/en/25", "org/", "allow"),
    ("https://notexample.org/es/1", "notexample.org", "/es/1", "org/", "allow"),
    ("https://example.org", "example.org", "", None, "allow"),
    ("https://É.net?q=https://example.org/es/", "É.net", "", None, "allow"),
    ("http://www.bad.net/page/?from=feed#top", "www.bad.net", "/page/", None, "block"),
    ("http://bad.net/page/2", "bad.net", "/page/2", None, "allow"),
    ("no address", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_rules_and_listed_addresses(spark):
    pages = spark.createDataFrame([(i, u[0], "x") for i, u in enumerate(URLS)] + [(None, URLS[0][0], "x")], "page_id long, url string, rule string")
    listed = spark.createDataFrame([("https://bad.net/page",), ("https://bad.net/page/",), (None,), ("nothing",)], "url string")
    got = {r.id: tuple(r)[1:] for r in judge_urls(pages, RULES, listed).collect()}
    assert got == {i: u[1:] for i, u in enumerate(URLS)} | {None: URLS[0][1:]}


def test_equals_a_plain_lookup_when_many_addresses_are_listed(spark):
    # Made-up addresses; a third of the pages share one.
    urls = [f"https://s{i % 50}.net/{i * 7919 % 4000}" for i in range(6000)] + ["http://hot.net/a/"] * 3000
    blocked = [f"http://www.s{i % 50}.net/{i}/?utm=1" for i in range(2000)] + ["https://hot.net/a"]
    keys = {re.sub(r"^http://www\.|/\?utm=1$|^https://", "", u) for u in blocked}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").repartition(5)
    got = judge_urls(pages, [], spark.createDataFrame([(u,) for u in blocked], "url string")).collect()
    assert len(got) == len(urls)
    expected = {i for i, u in enumerate(urls) if u.split("://")[1].rstrip("/") in keys}
    assert {r.id for r in got if r.verdict == "block"} == expected and 3000 < len(expected) < len(urls)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "page_id long, url string")
    one = spark.createDataFrame([(1, "http://a.net/x")], "page_id long, url string")
    assert judge_urls(none, RULES, one).count() == 0
    assert [r.verdict for r in judge_urls(one, RULES, none).collect()] == ["allow"]
