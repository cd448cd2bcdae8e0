"""URL verdicts against a plain loop over all rules."""

import re

from eventlens.llm.url_rules import PAGE_RULES, judge_urls

URLS = ["http://a.example.net/en/1?x=/y", "https://EXAMPLE.net/en", "http://example.net", "http://example.net/",
        "ftp://x.y.net?q", "http://myexample.com/de/1", "http://w.example.com/de/1#a", "http://example.com/DE/1",
        "https://blog.org/fr/a/b/c/d", "org/fr/", "", None, "http://", "x://org/fr/", "a\nb://c.org/fr/\nz",
        "http://a://b.net/", "http://net/" + "d/" * 3000, "http://" + "s." * 500 + "net/x", "http://a..net//"]
MORE = [("block", "a.example.net/e"), ("allow", "blog.org"), ("allow", "blog.org/fr/a/b/"), ("block", None),
        ("block", "blog.org/fr/a/x/"), ("allow", "net/"), ("block", "net/")]


def brute(url, rules):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = []
    for action, rule in rules:
        if rule:
            cut = rule.find("/") if "/" in rule else len(rule)
            name, start = rule[:cut], rule[cut:]
            if (host == name or host.endswith("." + name)) and path.startswith(start):
                fits.append((len(rule), action == "allow", rule, action))
    return (host, path, max(fits)[2], max(fits)[3]) if fits else (host, path, None, "allow")


def test_matches_brute_force(spark):
    pages = spark.createDataFrame([(i % 15, u, "c") for i, u in enumerate(URLS * 2)],
                                  "page_id long, url string, rule string")
    for rules in (PAGE_RULES, PAGE_RULES + MORE, []):
        got = judge_urls(pages, spark.createDataFrame(rules, "action string, rule string"))
        assert got.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
        expected = [(i % 15, u, *brute(u, rules)) for i, u in enumerate(URLS * 2)]
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)
    assert judge_urls(pages.limit(0), spark.createDataFrame(PAGE_RULES, "action string, rule string")).count() == 0


def test_columns_named_like_helpers_stay(spark):
    pages = spark.createDataFrame([("http://a.net/", "mine", 1)], "url string, winner string, winner_ long")
    rules = spark.createDataFrame(PAGE_RULES, "action string, rule string")
    assert judge_urls(pages, rules).collect() == [("http://a.net/", "mine", 1, "a.net", "/", "net/", "block")]
