import datetime
import random

from salesmart.llm.url_filters import filter_captures, rules_of, validity_intervals

DAY = lambda n: datetime.datetime(2020, 1, 1) + datetime.timedelta(days=n)


def expected(url, at, entries):
    """(blocked, rule) from the state of every rule at one time."""
    host, _, path = url.split("://")[1].partition("/")
    best = (0, None, False)
    for rule in {r for r, _, _ in entries}:
        domain, _, folder = rule.partition("/")
        if (host == domain or host.endswith("." + domain)) and (not folder or path.split("/")[0] == folder):
            past = [(-t.timestamp(), "bas".index(a[0]), a) for r, a, t in entries if r == rule and t <= at]
            if past and min(past)[2] != "strike":
                best = max(best, (len(rule), rule, min(past)[2] == "block"))
    return best[2], best[1]


def test_verdicts_equal_the_state_of_the_lists_at_fetch_time(spark):
    rng = random.Random(4)
    domains = ["a.example", "b.a.example", "c.example", "example", "a.example/x", "b.a.example/y"]
    entries = [(rng.choice(domains), rng.choice(["block", "allow", "strike"]), DAY(rng.randrange(900))) for _ in range(120)]
    hosts = ["a.example", "b.a.example", "z.b.a.example", "c.example", "other.test", "xa.example"]
    rows = [(k, f"http://{rng.choice(hosts)}/{rng.choice('xyz')}/1", DAY(rng.randrange(950))) for k in range(400)]
    captures = spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp").selectExpr("*", "1 as rule")
    log = spark.createDataFrame(entries, "rule string, action string, at timestamp")
    got = {r.page_id: (r.blocked, r.rule) for r in filter_captures(captures, log).collect()}
    assert got == {k: expected(url, at, entries) for k, url, at in rows}
    assert len(set(got.values())) > 6


def test_odd_rows(spark):
    rows = [(1, None, DAY(5)), (2, "http://a.example", None), (3, "not a url", DAY(5)), (4, "HTTP://u:p@A.Example:80?x", DAY(5))]
    captures = spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp")
    log = spark.createDataFrame(
        [("a.example", "block", DAY(1)), ("a.example", "block", DAY(1)), (None, "block", DAY(1)), ("a.example", "block", None),
         ("a.example", "odd", DAY(2))], "rule string, action string, at timestamp")
    assert {r.page_id: r.blocked for r in filter_captures(captures, log).collect()} == {1: False, 2: False, 3: False, 4: True}
    assert filter_captures(captures.where("false"), log).collect() == []
    assert {r.blocked for r in filter_captures(captures, log.where("false")).collect()} == {False}
    assert [tuple(r) for r in validity_intervals(log).collect()] == [("a.example", True, DAY(1), None)]
    rule = captures.where("page_id = 4").select(rules_of("url").alias("r")).first().r
    assert rule == ["a.example", "example"]
