"""URL rules on odd URLs, and ranks against a dense matrix, on made-up hosts."""

import random

import numpy as np
import pytest

from stormline.llm.host_trust import ALLOW, BLOCK, FOLLOW, STEPS, Rule, host_links, judge_urls, page_links, spread_ranks

RULES = [Rule("net", "/", BLOCK), Rule("good.net", "/", ALLOW), Rule("good.net", "/ads", BLOCK), Rule("seed.org", "/", ALLOW)]


def test_the_longest_rule_decides(spark, scratch):
    cases = {"https://a.NET/x": ("a.net", "/x", "net/", BLOCK), "http://good.net/": ("good.net", "/", "good.net/", ALLOW),
             "http://www.good.net/ads/1?q": ("www.good.net", "/ads/1", "good.net/ads", BLOCK),
             "http://notgood.net/ads": ("notgood.net", "/ads", "net/", BLOCK), "http://a.net": ("a.net", "", None, BLOCK),
             "http://É.org/a#b?c": ("É.org", "/a", None, ALLOW), "no scheme": ("", "", None, ALLOW),
             None: ("", "", None, ALLOW), "": ("", "", None, ALLOW), "x://?a://b/c": ("", "", None, ALLOW)}
    pages = spark.createDataFrame([(i, url, "clash") for i, url in enumerate(cases)] * 2, "page_id long, url string, host string")
    links = spark.createDataFrame([], "source string, target string")
    got = judge_urls(pages, links, RULES, scratch).collect()
    assert len(got) == 2 * len(cases)
    for row in got:
        assert tuple(row)[1:5] == list(cases.values())[row["page_id"]]
    assert judge_urls(pages.limit(0), links, RULES, f"{scratch}/none").count() == 0


def test_friends_of_blocked_hosts_are_blocked(spark, scratch):
    link = lambda url: f'<p>made up</p><A class="x" href="{url}">there</a><a href="/near">here</a>'
    pages = spark.createDataFrame([
        (1, "http://seed.org/", link("http://liked.com/a")), (2, "http://liked.com/", None),
        (3, "http://spam.net/", ""), (4, "http://fan.com/", link("https://spam.net/1") + link("http://spam.net/2")),
        (5, "http://alone.com/", link("http://alone.com/self"))], "page_id long, url string, html string")
    assert page_links(pages).count() == 4
    got = {r["page_id"]: r["verdict"] for r in judge_urls(pages, page_links(pages), RULES, scratch).collect()}
    assert got == {1: ALLOW, 2: ALLOW, 3: BLOCK, 4: BLOCK, 5: ALLOW}


def test_ranks_equal_a_dense_matrix(spark, scratch):
    draw = random.Random(8)
    hosts = [f"h{i}" for i in range(12)]
    pairs = [(f"http://{draw.choice(hosts)}/", f"http://{draw.choice(hosts[:9])}/") for _ in range(60)]
    seeds = [("h0", 3, 0), ("h1", 1, 2), ("h5", 0, 5)]
    ranks = spread_ranks(host_links(spark.createDataFrame(pairs, "source string, target string")),
                         spark.createDataFrame(seeds, "host string, trust long, distrust long"), scratch)
    got = {r["host"]: (r["trust"], r["distrust"]) for r in ranks.collect()}
    place = {host: i for i, host in enumerate(hosts)}
    links = np.zeros((12, 12))
    for a, b in pairs:
        if a != b:
            links[place[a[7:-1]], place[b[7:-1]]] += 1
    for number, matrix in enumerate((links, links.T)):
        matrix = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        start = np.zeros(12)
        for host, *weights in seeds:
            start[place[host]] = weights[number]
        start /= start.sum()
        rank = start
        for _ in range(STEPS):
            rank = FOLLOW * rank @ matrix + (1 - FOLLOW) * start
        assert [got.get(h, (0, 0))[number] for h in hosts] == pytest.approx(list(rank / rank.sum()))
