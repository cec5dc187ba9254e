"""Captures against dated lists: intervals, subdomains, missing values. Hosts are made up."""

from __future__ import annotations

import random
from datetime import datetime

from tripdq.llm.url_filter import filter_urls

DAY = lambda d: datetime(2024, 1, d)
LIST = [("bad.example", "spam", DAY(5), True), ("bad.example", "spam", DAY(10), False), ("x.bad.example", "ads", DAY(7), True),
        ("x.bad.example", "ads", DAY(8), True), (None, "spam", DAY(1), True), ("other.example", None, None, True), ("Dot.Example.", None, DAY(2), True)]
ENTRIES = "domain string, category string, listed_at timestamp, active boolean"


def judge(spark, rows, entries=LIST):
    captures = spark.createDataFrame(rows, "url string, fetched_at timestamp, host string")
    return filter_urls(captures, spark.createDataFrame(entries, ENTRIES))


def test_only_entries_active_at_fetch_time_count(spark):
    url = "https://me@X.Bad.Example:80/a?b"
    rows = [(url, DAY(d), "old") for d in (4, 5, 7, 10, 10)]
    got = sorted((r["fetched_at"].day, r["blocked"], r["blocked_by"], r["categories"]) for r in judge(spark, rows).collect())
    assert got == [(4, False, None, []), (5, True, "bad.example", ["spam"]), (7, True, "x.bad.example", ["ads", "spam"]),
                   (10, True, "x.bad.example", ["ads"]), (10, True, "x.bad.example", ["ads"])]


def test_odd_urls_match_nothing(spark):
    rows = [(None, DAY(6), None), ("", DAY(6), None), ("no url", DAY(6), None), ("http://bad.example", None, None),
            ("http://notbad.example/", DAY(6), None), ("http://dot.example./" + "x" * 100_000, DAY(6), None)]
    got = judge(spark, rows).collect()
    assert len(got) == len(rows)
    assert [r["host"] for r in got if r["blocked"]] == ["dot.example"]


def test_verdicts_match_a_replay_of_the_list(spark):
    pick = random.Random(4)
    domains = ["a.example", "b.a.example", "c.b.a.example", "d.example", "example"]
    entries = sorted({(pick.choice(domains), pick.choice(["ads", "spam"]), DAY(pick.randrange(1, 28))): pick.random() < 0.6 for _ in range(60)}.items())
    hosts = [*domains, "x.c.b.a.example", "xa.example"]
    rows = [(f"http://{pick.choice(hosts)}/{i}", DAY(pick.randrange(1, 29)), None) for i in range(400)]
    got = judge(spark, rows, [(*key, active) for key, active in entries]).collect()
    assert len(got) == len(rows)
    for r in got:
        state = {(domain, category): active for (domain, category, at), active in entries if at <= r["fetched_at"]}
        met = {key for key, active in state.items() if active and f".{r['host']}".endswith(f".{key[0]}")}
        domain = max((d for d, _ in met), key=len, default=None)
        assert (r["blocked"], r["blocked_by"], r["categories"]) == (bool(met), domain, sorted({c for _, c in met}))


def test_empty_tables(spark):
    assert judge(spark, []).count() == 0
    assert not judge(spark, [("http://bad.example", DAY(6), None)], []).first()["blocked"]
