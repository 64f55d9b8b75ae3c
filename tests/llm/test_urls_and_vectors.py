"""Verdicts on urls and exact nearest vectors."""

import numpy as np
from pyspark.sql import functions as F

from ventaflow.llm import top_k_search, url_reputation


def test_rules_hosts_and_paths(spark):
    cases = {
        "https://WWW.Example.org/es/1?q": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://a.com/fr/x#y": ("a.com", "/fr/x", "com/fr/", "allow"),
        "http://a.com/fr": ("a.com", "/fr", None, None),
        "http://x.org": ("x.org", "", None, None),
        "x://É.ORG?u=http://b.com/de/": ("É.org", "", None, None),
        "no scheme": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(cases)], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_reputation.judge_urls(pages).collect()}
    assert len(got) == len(cases)
    for i, want in enumerate(cases.values()):
        assert (got[i].host, got[i].path, got[i].rule) == want[:3]
        assert got[i].verdict == want[3] or want[3] is None and got[i].verdict in ("allow", "block")
    assert url_reputation.judge_urls(pages.limit(0)).count() == 0


def test_reputation_needs_evidence(spark):
    urls = [f"http://bad.com/de/{i}" for i in range(60)] + [f"http://good{i % 20}.com/fr/{i}" for i in range(200)]
    urls += ["http://bad.com/en/", "http://www.bad.com/en/", "http://good3.com/en/", "http://new.net/", "http://one.com/de/", "http://one.com/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {urls[r.page_id]: r.verdict for r in url_reputation.judge_urls(pages).collect()}
    assert [got[u] for u in urls[-6:]] == ["block", "block", "allow", "allow", "block", "allow"]


def test_domains_and_suffixes(spark):
    hosts = spark.createDataFrame([("a.b.co.uk",), ("x.y.com",), ("com",), ("",)], "h string")
    got = hosts.select(url_reputation.registered_domain(F.col("h")), url_reputation.host_suffix(F.col("h"))).collect()
    assert [tuple(r) for r in got] == [("b.co.uk", "co.uk"), ("y.com", "com"), ("com", "com"), ("", "")]


def test_top_k_is_exact(spark):
    draw = np.random.default_rng(0)
    vectors = {i: draw.normal(size=8).tolist() for i in range(300)}
    vectors |= {i: vectors[0] for i in range(1000, 1040)}  # many ties
    odd = [(2000, None), (2001, [None] * 8), (2002, [float("nan")] * 8), (2003, [float("inf")] * 8), (None, vectors[0])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>").repartition(5)
    whole = {i: np.floor(1024 * np.array(v, np.float32).astype(float)) for i, v in vectors.items()}
    want = []
    for q in (i for i in vectors if i % 100 == 0):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in vectors if i != q)[:10]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    got = top_k_search.top_k(table, F.col("vec_id") % 100 == 0, query_block=2)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    few = top_k_search.top_k(table.where("vec_id < 4"), F.col("vec_id") % 100 == 0)
    assert few.count() == 3 and top_k_search.top_k(table.limit(0), F.col("vec_id") > 0).count() == 0
