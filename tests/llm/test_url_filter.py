import random

from driftwatch.llm.components import connected_components
from driftwatch.llm.url_filter import RULE_SCHEMA, judge_urls

RULES = [("allow", "good.test", "/"), ("block", "bad.test", "/"), ("allow", "bad.test", "/fine/"), ("block", "test", "/x")]
SCHEMA = "page_id long, url string, html string, host string, verdict int"


def judge(spark, pages, redirects=()):
    frame = spark.createDataFrame([(i, u, h, "h", 1) for i, (u, h) in enumerate(pages)], SCHEMA)
    links = spark.createDataFrame(list(redirects), "source string, target string") if redirects else None
    return judge_urls(frame, spark.createDataFrame(RULES, RULE_SCHEMA), links).orderBy("page_id").collect()


def canonical(url):
    return f'<html><LINK href="{url}" rel="canonical"></html>'


def test_rules_hosts_and_paths(spark):
    found = judge(spark, [("http://A.Bad.TEST/Fine/", None), ("http://a.bad.test/fine/1?q#f", None), ("x://notbad.test", None),
                          ("ftp://bad.test?x/", None), ("https://other.test/xyz", None), ("no scheme", None), (None, None), ("", None)])
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == [
        ("a.bad.test", "/Fine/", "bad.test/", "block"), ("a.bad.test", "/fine/1", "bad.test/fine/", "allow"),
        ("notbad.test", "", None, "allow"), ("bad.test", "", None, "allow"), ("other.test", "/xyz", "test/x", "block"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow")]


def test_blocks_follow_aliases_unless_one_is_allowed(spark):
    refresh = '<meta http-equiv="refresh" content="0; url=http://mirror.example/a">'
    found = judge(spark, [
        ("http://mirror.example/a/?utm_source=z", canonical("http://bad.test/a")), ("https://mirror.example/a#top", None),
        ("http://hop.example/", refresh), ("http://far.example/b", None), ("http://both.example/", canonical("http://bad.test/c")),
        ("http://clean.example/", None), ("http://clean.example/", None)],
        [("http://far.example/b", "http://hop.example"), ("http://both.example", "http://good.test/c"), (None, "http://bad.test/a")])
    assert [r.verdict for r in found] == ["block"] * 4 + ["allow"] * 3
    assert len({r.aliases for r in found[:4]}) == 1


def test_no_pages(spark):
    assert judge(spark, []) == []


def test_components_equal_a_search(spark):
    rng = random.Random(8)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(150)] + [(i, i + 1) for i in range(400, 460)]
    edges += [(None, 3), (5, 5), (7, 8), (8, 7)] + [(900, i) for i in range(901, 950)]
    label = {n: n for e in edges for n in e if None not in e and e[0] != e[1]}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if a in label and b in label and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == label and len(found) == len(label)
