"""Verdicts at the edges of intervals, for made-up lists and captures."""

import random
from datetime import datetime

import pytest

from skymetrics.llm.url_filter import filter_captures


def _day(day):
    return datetime(2025, 1, day)


ENTRIES = [
    ("example.org", "block", _day(5)), ("example.org", "remove", _day(10)), ("example.org", "block", _day(20)),
    ("ok.example.org", "allow", _day(6)), ("site.net/ads", "block", _day(1)), ("Site.net/ads/fair/", "allow", _day(1)),
    ("tie.com", "allow", _day(3)), ("tie.com", "block", _day(3)), ("tie.com", "remove", _day(3)), ("tie.com", "block", _day(3)),
    (None, "block", _day(1)), ("null.com", None, _day(1)), ("null.com", "block", None),
]

CAPTURES = [  # address, day, expected pattern, expected verdict
    ("http://example.org/", 4, None, False),
    ("http://example.org/", 5, "example.org", True),
    ("https://WWW.Example.org:8080/a?b#c", 9, "example.org", True),
    ("http://example.org/", 10, None, False),
    ("http://example.org/", 25, "example.org", True),
    ("http://notexample.org/", 25, None, False),
    ("http://user@a.ok.example.org./x", 25, "ok.example.org", False),
    ("http://site.net/adsense", 2, None, False),
    ("http://site.net//ads/x/y", 2, "site.net/ads", True),
    ("http://site.net/ads/fair/play?q=/ads", 2, "site.net/ads/fair", False),
    ("//tie.com", 3, "tie.com", True),
    ("http://null.com", 3, None, False),
    ("no address", 9, None, False),
    ("", 9, None, False),
    (None, 9, None, False),
    ("http://example.org/" + "a/" * 100_000, 9, "example.org", True),
]


def test_captures(spark):
    entries = spark.createDataFrame(ENTRIES, "pattern string, action string, effective_at timestamp")
    rows = [(i, url, _day(day), "old") for i, (url, day, *_) in enumerate(CAPTURES)]
    rows += [rows[1], (len(rows), "http://example.org/", None, "old")]
    captures = spark.createDataFrame(rows, "pattern int, url string, fetched_at timestamp, blocked string")
    out = filter_captures(captures, entries).collect()
    assert len(out) == len(rows)
    want = {i: (pattern, blocked) for i, (*_, pattern, blocked) in enumerate(CAPTURES)} | {len(CAPTURES): (None, False)}
    assert {r["pattern"]: (r["listed_by"], r["blocked"]) for r in out} == want
    assert filter_captures(captures.limit(0), entries).collect() == []
    assert not any(r["blocked"] for r in filter_captures(captures, entries.limit(0)).collect())


def _plain_verdict(host, path, day, entries):
    """The longest pattern that covers an address and is in force, found by trying every entry."""
    best = None
    for pattern in {p for p, *_ in entries}:
        past = [(when, action) for p, action, when in entries if p == pattern and when <= _day(day)]
        if not past:
            continue
        latest = max(when for when, _ in past)
        action = min((a for when, a in past if when == latest), key=["block", "allow", "remove"].index)
        covers = f"{host}{path}/".startswith(f"{pattern}/") if "/" in pattern else f".{host}".endswith(f".{pattern}")
        if covers and action != "remove":
            best = max(best or (0, "", ""), (len(pattern), pattern, action))
    return best and best[1:]


@pytest.mark.parametrize("seed, domains", [(1, ["com", "a.com", "b.a.com", "a.org"]), (2, ["a.com", "b.a.com", "b.org"]), (3, [])])
def test_equals_trying_every_entry(spark, seed, domains):
    chance = random.Random(seed)
    hosts = ["com", "a.com", "b.a.com", "c.b.a.com", "a.org", "b.org", "x.b.org"]
    paths = ["", "/x", "/x/y", "/xy", "/y/x"]
    patterns = domains + [host + path for host in ("a.com", "b.a.com", "b.org") for path in ("/x", "/x/y")]
    entries = [(chance.choice(patterns), chance.choice(["block", "allow", "remove"]), _day(chance.randint(1, 20))) for _ in range(40)]
    captures = [(i, chance.choice(hosts), chance.choice(paths), chance.randint(1, 25)) for i in range(400)]
    rows = spark.createDataFrame([(i, f"http://{host}{path}", _day(day)) for i, host, path, day in captures], "id int, url string, fetched_at timestamp")
    found = filter_captures(rows, spark.createDataFrame(entries, "pattern string, action string, effective_at timestamp")).collect()
    assert {r["id"]: r["listed_by"] and (r["listed_by"], r["listed_as"]) for r in found} == {
        i: _plain_verdict(host, path, day, entries) for i, host, path, day in captures}
