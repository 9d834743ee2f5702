"""URL lists on literal rows; hosts and dates are made up."""

import random
from datetime import date
from urllib.parse import urlsplit

from shoplens.llm.url_lists import match_lists


def test_entries_count_only_while_listed(spark):
    history = spark.createDataFrame([
        ("ads", "Example.com", date(2024, 1, 10), True), ("ads", "example.com", date(2024, 2, 1), False),
        ("ads", "example.com", date(2024, 3, 1), True), ("spam", "https://b.org/Bad/", date(2024, 1, 1), True),
        ("odd", "same.net", date(2024, 1, 1), True), ("odd", "same.net", date(2024, 1, 1), False),
        ("odd", None, date(2024, 1, 1), True), ("odd", "b.org", None, True), ("ads", "example.com", date(2024, 1, 10), True),
    ], "list string, entry string, day date, added boolean")
    rows = [
        (1, "http://www.example.com/x", date(2024, 1, 9), []), (2, "http://www.EXAMPLE.com:80", date(2024, 1, 10), ["ads"]),
        (3, "https://example.com/", date(2024, 2, 1), []), (4, "https://u@example.com?q", date(2024, 9, 1), ["ads"]),
        (5, "http://notexample.com/", date(2024, 9, 1), []), (6, "http://b.org/bad/page?x#y", date(2024, 9, 1), ["spam"]),
        (7, "http://b.org/badly", date(2024, 9, 1), []), (8, "http://a.b.org/bad", date(2024, 9, 1), []),
        (9, "http://same.net", date(2024, 9, 1), []), (10, None, date(2024, 9, 1), []), (11, "", date(2024, 9, 1), []),
        (12, "http://example.com", None, []), (13, "http:///path", date(2024, 9, 1), []),
    ]
    captures = spark.createDataFrame([r[:3] + ("z",) for r in rows], "page_id long, url string, fetched_on date, list string")
    got = {r.page_id: (r.lists, r.blocked) for r in match_lists(captures, history).collect()}
    assert got == {r[0]: (r[3], bool(r[3])) for r in rows}
    assert match_lists(captures.limit(0), history).collect() == []
    assert not match_lists(captures, history.limit(0)).filter("blocked").collect()


def test_matches_equal_a_loop_over_all_entries(spark):
    rng, day = random.Random(8), date(2024, 1, 1)
    hosts = ["a.com", "b.a.com", "c.b.a.com", "1.2.3.4", "3.4", "com", "A.com"]
    paths = ["", "/", "/ads", "/ads/x", "/Ads/x/y", "/adsx"]

    def made():
        return rng.choice(hosts) + rng.choice(["", ":8080"]) + rng.choice(paths)

    def parts(text):
        url = urlsplit("//" + text.lower())
        return url.hostname, [s for s in url.path.split("/") if s]

    def covers(entry, url):
        (host, steps), (own, path) = parts(entry), parts(url)
        below = own.endswith("." + host) and not own.replace(".", "").isdigit() and not steps
        return (own == host or below) and path[:len(steps)] == steps

    entries, urls = [made() for _ in range(12)], [made() for _ in range(60)]
    history = spark.createDataFrame([(str(i), e, day, True) for i, e in enumerate(entries)], "list string, entry string, day date, added boolean")
    captures = spark.createDataFrame([(i, "http://" + u, day) for i, u in enumerate(urls)], "page_id long, url string, fetched_on date")
    got = {r.page_id: r.lists for r in match_lists(captures, history).collect()}
    assert got == {i: sorted(str(j) for j, e in enumerate(entries) if covers(e, u)) for i, u in enumerate(urls)}
