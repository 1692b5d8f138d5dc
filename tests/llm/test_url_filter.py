"""The URL automaton against regular expressions, and page verdicts against rules worked out by hand. All URLs are made up for the test."""

import random
import re

import pyarrow as pa
import pytest

from saldo.llm import queries
from saldo.llm.url_filter import Rule, compile_rules, first_fitting, judged, site_rules


def as_regex(glob):
    parts = re.findall(r"\*\*|\[.[^\]]*\]|.", glob, re.DOTALL)
    own = {"**": "(?s:.*)", "*": "[^/]*", "?": "[^/]"}
    return re.compile("".join(own.get(p) or (f"(?:{'|'.join(map(re.escape, p[1:-1]))})" if len(p) > 1 else re.escape(p)) for p in parts))


def test_all_globs_at_once_equal_regular_expressions():
    rng = random.Random(5)
    globs = ["".join(rng.choice(["a", "b", "/", ".", "é", "*", "**", "?", "[ab]", "[.*]"]) for _ in range(rng.randint(0, 12))) for _ in range(60)]
    texts = ["".join(rng.choice("aab/.é*") for _ in range(rng.randint(0, 14))) for _ in range(3000)] + ["", "a" * 5000]
    found = first_fitting(pa.array(texts), compile_rules([Rule(g, "block") for g in globs]))
    patterns = [as_regex(g) for g in globs]
    expected = [next((i for i, p in enumerate(patterns) if p.fullmatch(t)), -1) for t in texts]
    assert found.tolist() == expected and len(set(expected)) > 10
    assert first_fitting(pa.array(texts[:3]), compile_rules([])).tolist() == [-1] * 3


URLS = {
    "http://Example.NET/en/1?x=/de/": ("example.net", "/en/1", "example.net/en/", "allow"),
    "http://a.example.net/EN/1": ("a.example.net", "/EN/1", "net/", "block"),
    "http://net": ("net", "", None, "allow"),
    "ftp://x.net/": ("x.net", "/", "net/", "block"),
    "http://notexample.com/de/1": ("notexample.com", "/de/1", None, "allow"),
    "http://www.example.com/de/1#/fr/": ("www.example.com", "/de/1", "example.com/de/", "block"),
    "http://x.org/fr": ("x.org", "/fr", None, "allow"),
    "http://x.org/fr/": ("x.org", "/fr/", "org/fr/", "allow"),
    "http://cheap-pills.example.com/en/2": ("cheap-pills.example.com", "/en/2", None, "block"),
    "http://pillshop.example.com/spam/": ("pillshop.example.com", "/spam/", None, "allow"),
    "http://a.com/x.net/y": ("a.com", "/x.net/y", None, "allow"),
    "http://a\nb.net/\n?q": ("a\nb.net", "/\n", "net/", "block"),
    "http://É.net?a://b": ("É.net", "", None, "allow"),
    "www.example.net/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


@pytest.fixture
def folder(spark, tmp_path):
    rows = [(i, url, "x", "y") for i, url in enumerate(URLS)] * 2
    spark.createDataFrame(rows, "page_id long, url string, html string, host string").write.parquet(f"{tmp_path}/pages.parquet")
    return str(tmp_path)


def test_page_verdicts(spark, folder):
    rows = queries.page_url_verdicts(spark, folder).collect()
    assert len(rows) == 2 * len(URLS)
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == list(URLS.values())[r.page_id]


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(None, "http://a.net/", "z")], "page_id long, url string, verdict string")
    assert judged(pages, []).collect()[0].verdict == "allow"
    assert judged(pages.limit(0), site_rules([("block", "net", "/")])).count() == 0
