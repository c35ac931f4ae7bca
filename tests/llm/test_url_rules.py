import re

from holdfast.llm.url_rules import judge_urls

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("Example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
    ("a.com", "", "block"),
    ("a.com", "", "allow"),
    (None, "/", "block"),
]
URLS = [
    "http://example.org/es/1?x",
    "https://WWW.Example.ORG/en/12#y",
    "http://notexample.org/es/",
    "http://example.org",
    "http://x.com/de/",
    "http://com/fr/?",
    "http://b.a.com",
    "http://b.a.com/fr/9",
    "ftp://a.b.c://d/e",
    "http://org?q/",
    "no scheme",
    "",
    None,
    "http://" + "a." * 3000 + "org/" + "x" * 3000,
    "http://É.org/é\n/z",
]


def plain(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = [
        (len(h) + len(p), len(h), action, h.lower() + p)
        for h, p, action in RULES
        if h and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)
    ]
    *_, action, rule = max(fits, default=("allow", None))
    return host, path, rule, action


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, action string")
    rows = [(i, url, "x") for i, url in enumerate(URLS)] + [(None, URLS[0], "x"), (0, URLS[0], "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string")
    found = judge_urls(pages, rules).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.host, r.path, r.rule, r.verdict) == plain(URLS[r.page_id or 0])
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.limit(0), "block").collect()} == {"block"}
