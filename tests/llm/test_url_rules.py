"""URL rules against trying every rule on every url."""

import random
import re

import pytest
from sqlcheck import data_dir

from wardstat.llm import url_rules


def parts(url):
    if not url or "://" not in url:
        return "", ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), path


def decide(url, rules):
    host, path = parts(url)
    fitting = []
    for rule, verdict in rules:
        of, slash, rest = rule.partition("/")
        if (host == of or host.endswith("." + of)) and path.startswith(slash + rest):
            fitting.append((len(rule), len(of), rule, verdict))
    return (host, path, *(max(fitting)[2:] if fitting else (None, "allow")))


def check(urls, rules, rows):
    assert len(rows) == len(urls)
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == decide(urls[r.page_id], rules), urls[r.page_id]


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_pages(spark, scale):
    folder = data_dir(scale)
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").collect()}
    rows = url_rules.judge_pages(spark, folder).collect()
    check(urls, url_rules.CRAWL_RULES, rows)
    assert len({r.rule for r in rows}) > 3


def test_nested_rules_and_odd_urls(spark):
    rng = random.Random(4)
    hosts = ["a.b.c", "b.c", "x.b.c", "c", "ab.c", "b.c.d", "A.B.c", "é.c", "b.c:80", ".c", ""]
    paths = ["", "/", "/p", "/p/q", "/p/q/r", "/pq", "/P", "?x=/p", "#/p", "/p?y", "/éÿ"]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(3000)]
    urls += [None, "", "no scheme", "://", "http://http://b.c/p", "http://b.c/" + "p/" * 5000]
    rules = [("c/", "allow"), ("b.c/p", "block"), ("b.c/p/q", "allow"), ("c/p/q/r", "block"), ("a.b.c", "block"),
             ("b.c/pq", "allow"), ("x.b.c/p/", "block"), ("b.c", "allow"), ("é.c/", "block")]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    asked = spark.createDataFrame([*rules, (None, "block")], "rule string, verdict string")
    check(dict(enumerate(urls)), rules, url_rules.judge_urls(df, asked).collect())
    assert url_rules.judge_urls(df.limit(0), asked).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(df, asked.limit(0), default="block").collect()} == {"block"}


def test_rows_with_null_and_repeated_keys(spark):
    rows = [(None, "http://a.b/x"), (None, "http://a.b/x"), (7, "http://a.b/x"), (7, "http://a.b/x"), (7, "http://c/x"), (None, None)]
    df = spark.createDataFrame(rows, "page_id long, url string")
    rules = spark.createDataFrame([("b/", "block")], "rule string, verdict string")
    got = sorted((r.page_id or 0, r.host, r.verdict) for r in url_rules.judge_urls(df, rules).collect())
    assert got == [(0, "", "allow"), (0, "a.b", "block"), (0, "a.b", "block"), (7, "a.b", "block"), (7, "a.b", "block"), (7, "c", "allow")]
