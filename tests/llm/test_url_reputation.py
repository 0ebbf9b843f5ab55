"""URL parts, rules and host reputation."""

from tidemark.llm.url_reputation import Rule, judge

RULES = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "com", "/de/")]


def test_rules_and_parts(spark):
    cases = [
        ("https://A.Example.org/es/1?x#y", "a.example.org", "/es/1", "example.org/es/", "block"),
        ("http://example.org/en", "example.org", "/en", "org/", "allow"), ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("x://É.com?/de/", "É.com", "", None, "allow"), ("x://y.com/de/a://b", "y.com", "/de/a://b", "com/de/", "block"),
        ("no scheme", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(u, "old") for u, *_ in cases], "url string, host string")
    got = judge(pages, spark.createDataFrame([], "url string, bad int"), RULES).collect()
    assert sorted([(r.url, r.host, r.path, r.rule, r.verdict) for r in got], key=str) == sorted(cases, key=str)


def test_hosts_borrow_from_their_relatives(spark):
    seen = [(f"http://h{i}.bad.net/{j}", 1) for i in range(8) for j in range(10)] + [(f"http://h{i}.good{k}.net/{j}", 0) for k in range(6) for i in range(4) for j in range(10)]
    seen += [("http://odd.good1.net/", 1), (None, 1), ("http://x.net/", None)]
    urls = ["http://new.bad.net/", "http://new.good1.net/", "http://odd.good1.net/z", "http://h1.bad.net/z", "http://unknown.net/", "http://else.where/"]
    pages, outcomes = spark.createDataFrame([(u,) for u in urls], "url string"), spark.createDataFrame(seen, "url string, bad int")
    got = {r.url: r for r in judge(pages, outcomes).collect()}
    assert [got[u].verdict for u in urls] == ["block", "allow", "allow", "block", "allow", "allow"]
    assert got[urls[1]].bad_share < got[urls[2]].bad_share < got[urls[0]].bad_share
    assert judge(pages.limit(0), outcomes, RULES).count() == 0
