"""URL verdicts against a plain loop over all rules."""

from __future__ import annotations

import re

from sessionkit.llm.url_rules import judge_urls

RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("a.org", "/x", "block"), ("a.org", "/x", "allow"), ("a.org", "", "allow"),
    ("org", "/deep/er/path/f", "block"), (None, "/", "block"),
]
# Made-up addresses with missing parts, upper case, odd ports and near misses of the rules.
URLS = [
    None, "", "no scheme", "http://", "https://EXAMPLE.com/en/1?q=/es/", "http://www.example.com/en/", "http://x.net/es/#f",
    "http://x.net/es", "http://b.a.org/xyz", "http://a.org", "http://ba.org/xyz", "http://notexample.com/en/", "ftp://com/",
    "http://com?x", "http://z.org/deep/er/path/file", "http://z.org/deep/er/path/", "http://..com/en//", "a://b.com/://c",
    "http://a.org/x\ny", "http://" + "a." * 3000 + "com/" + "b/" * 3000,
]


def brute(url):
    m = re.match(r"(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1].lower(), m[2]) if m else ("", "")
    fits = [
        (len(h + p), len(h), h + p, action)
        for h, p, action in RULES
        if h and host and (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def test_verdicts_equal_a_loop_over_all_rules(spark):
    pages = spark.createDataFrame([(i // 2, u, "old", "x") for i, u in enumerate(URLS * 2)],
                                  "page_id long, url string, rule string, digest string")
    rules = spark.createDataFrame(RULES, "host string, path string, action string")
    got = [(r.page_id, r.url, r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()]
    want = [(i // 2, u, *brute(u)) for i, u in enumerate(URLS * 2)]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert judge_urls(pages.limit(0), rules).collect() == []
    assert {r.verdict for r in judge_urls(pages, rules.limit(0), default="block").collect()} == {"block"}
