"""URL verdicts against a search through all rules for every URL."""

from __future__ import annotations

import random

from sluice.llm.url_filter import judge_urls

PARTS = "page_id long, url string, rule string"


def plain_verdict(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
        path = rest[cut:].split("?")[0].split("#")[0]
    fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0]) + len(r[1]), len(r[0]), r[2]), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def check(spark, urls, rules):
    pages = spark.createDataFrame([(k, u, "old") for k, u in enumerate(urls)], PARTS)
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, table).collect()}
    assert got == {k: plain_verdict(u, rules) for k, u in enumerate(urls)}


def test_equals_search_through_rules(spark):
    rng = random.Random(2)
    labels, steps = ["a", "b", "ab", "a-b", "ç"], ["", "/", "/x", "/x/", "/x/y", "/xy", "/é/"]
    def host():
        return ".".join(rng.choices(labels, k=rng.randrange(1, 4)))

    rules = list({(h, p): (h, p, rng.choice(["allow", "block"])) for h, p in ((host(), rng.choice(steps)) for _ in range(40))}.values())
    urls = [f"{rng.choice(['http', ''])}://{host().upper()}{rng.choice(steps)}{rng.choice(['', '?q=/x/', '#/x'])}" for _ in range(300)]
    check(spark, [*urls, None, "", "a.b/x/", "http://", "http://a:80/x", "http://.a/x/", "x://a?://b/x/"], rules)


def test_without_rules_or_pages(spark):
    check(spark, ["http://a/x"], [])
    check(spark, [], [("a", "/", "block")])
