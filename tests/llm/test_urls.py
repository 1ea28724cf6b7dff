import re

import pytest

from aerofare.llm.urls import SITE_RULES, Rule, page_verdicts, url_verdicts


def brute_force(url, rules, default="allow"):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = parts.groups() if parts else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = [r for r in rules if (not r.host or host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fitting, key=lambda r: (len(r.host), len(r.path)), default=None)
    return (host, path, best and best.host + best.path, best.verdict if best else default)


# Made-up rules: nested hosts and paths, one that ends inside a segment, one for every host.
RULES = SITE_RULES + [Rule("a.b.net", "/x", "block"), Rule("b.net", "/x/y/z", "allow"), Rule("b.net", "/x/ye", "block"),
                      Rule("", "/private/", "block"), Rule("b.net", "", "allow")]
URLS = ["https://www.example.com/en/1?x=/es/", "http://EXAMPLE.com/en/", "http://example.com/en", "http://m.Example.com/en/2#a",
        "https://com", "https://com/", "http://notexample.com/en/1", "http://x.net/es/1", "http://x.net/es", "http://net/fr/",
        "http://a.b.net/xy", "http://q.a.b.net/x/y/z", "http://c.b.net/x/y/zz", "http://c.b.net/x/yes", "http://b.net",
        "http://org/private/1", "example.com/en/1", "", None, "://", "http://é.net/es/é\n/", "http://a..com//", "http://b.net/" + "x/" * 20_000,
        "http://x.net:80/es/", "ftp://u@x.net/es/a://b.com/"]


@pytest.mark.parametrize("rules", [SITE_RULES, RULES, []])
def test_equals_brute_force(spark, rules):
    rows = [(k // 2, url, "kept out") for k, url in enumerate(URLS * 2)] + [(None, URLS[0], None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    expected = sorted((str(page), *brute_force(url, rules)) for page, url, _ in rows)
    got = [(str(r.page_id), r.host, r.path, r.rule, r.verdict) for r in url_verdicts(pages, rules).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert url_verdicts(pages.limit(0), rules).count() == 0


def test_contradicting_rules_are_refused(spark):
    with pytest.raises(ValueError):
        url_verdicts(spark.createDataFrame([(1, "x")], "page_id long, url string"),
                     [Rule("com", "/", "allow"), Rule("com", "/", "block")])


def test_page_verdicts(spark, odd):
    pages = spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "url").collect()
    expected = sorted(((p, *brute_force(url, SITE_RULES)) for p, url in pages), key=str)
    assert sorted(map(tuple, page_verdicts(spark, odd).collect()), key=str) == expected
    assert {r[4] for r in expected} == {"allow", "block"}
