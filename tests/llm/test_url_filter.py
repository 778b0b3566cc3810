"""URL verdicts: parts and rules by plain Python, the trees on hosts that they never saw."""

from __future__ import annotations

import re

from tessera.llm import url_filter

RULES = [("net/", "block"), ("b.net/en/", "allow"), ("a.com/de/", "block"), ("x.y/z", "allow"), ("y/zz/", "block"), ("nopath", "block")]
URLS = [
    None, "", "no scheme", "http://", "http://NET/", "http://a.net", "https://A.b.net/en/1?q=/de/", "http://b.net/e", "http://bb.net/en/",
    "http://a.com/de/x#y", "ftp://x.a.com/de", "http://a.com?u=http://b.net/", "http://x.y/zz/", "http://Ä.net/é", "http://" + "a." * 3000 + "net/" + "x" * 9000,
]


def plain_parts(url):
    if url is None or "://" not in url:
        return "", ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), path


def plain_rule(host, path):
    fits = [(len(r), r.index("/"), r, v) for r, v in RULES if "/" in r]
    fits = [f for f in fits if ("." + host).endswith("." + f[2][: f[1]]) and path.startswith(f[2][f[1] :])]
    return max(fits)[2:] if fits else (None, None)


def test_parts_and_longest_rules(spark):
    rows = spark.createDataFrame([(i, u, "old", "old") for i, u in enumerate([*URLS, *URLS])], "page_id long, url string, host string, rule string")
    rules = spark.createDataFrame(RULES, "rule string, ruling string")
    model = url_filter.train(spark.createDataFrame([], "url string, blocked boolean"))
    found = url_filter.judge_urls(rows, rules, model).collect()
    assert len(found) == 2 * len(URLS)
    for r in found:
        host, path = plain_parts(r.url)
        rule, ruling = plain_rule(host, path)
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, ruling or "allow"), r.url


def test_trees_recognise_unseen_hosts(spark):
    # Made-up addresses: unwanted hosts join two words with a hyphen.
    def address(i, host):
        return f"http://{host}.site.org/en/{i}"

    good = [(address(i, f"plain{chr(97 + i % 20)}"), False) for i in range(400)]
    bad = [(address(i, f"casino-{chr(97 + i % 20)}"), True) for i in range(80)]
    labelled = spark.createDataFrame([*good, *bad, (None, True), (address(1, "open"), None)], "url string, blocked boolean")
    model = url_filter.train(labelled)
    unseen = [(address(7, "cheap-goods"), "block"), (address(7, "garden"), "allow"), (None, "allow")]
    rules = spark.createDataFrame([], "rule string, ruling string")
    found = url_filter.judge_urls(spark.createDataFrame(unseen, "url string, wanted string"), rules, model).collect()
    assert all(r.verdict == r.wanted for r in found), found


def test_words_label_hosts(spark):
    urls = [("http://m.free-bets.org/",), ("http://bets.org",), ("http://alphabets.org/bets",), (None,)]
    assert [r.blocked for r in url_filter.label_by_words(spark.createDataFrame(urls, "url string")).collect()] == [True, True, False, False]
