"""Vector searches and page operators against brute-force versions. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import math
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from floodcast.llm.ann import nearest_neighbours
from floodcast.llm.queries import in_steps
from floodcast.llm.topk import exact_top_k
from floodcast.llm.url_filter import judge_urls, split_name
from floodcast.llm.warc import MAGIC, read_archives, write_archives

VECTORS = "vec_id long, vector array<double>, score string"


def odd_vectors(dimensions, seed=0):
    """Random vectors with many copies, and rows that take no part."""
    rng = np.random.default_rng(seed)
    rows = [(i, rng.normal(size=dimensions).round(2).tolist(), "mine") for i in range(400)]
    rows += [(i, rows[0][1], "mine") for i in range(400, 520)]
    return rows, [(900, None, ""), (901, [0.0, None] * (dimensions // 2), ""), (None, rows[1][1], "")]


def by_query(df):
    found = {}
    for r in df.orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    return found


def test_top_k_is_exact_with_ties_to_the_smaller_id(spark):
    rows, odd = odd_vectors(8)
    whole = F.transform("vector", lambda x: F.floor(x * 10))
    table = spark.createDataFrame(rows + rows[:3] + odd, VECTORS).withColumn("vector", whole)
    found = by_query(exact_top_k(table, F.col("vec_id") % 20 == 0, 20))
    x = np.floor(np.array([v for _, v, _ in rows]) * 10).astype(int)
    assert sorted(found) == list(range(0, 520, 20))
    for q, got in found.items():
        scores = x @ x[q]
        order = [i for i in np.lexsort((np.arange(520), -scores)).tolist() if i != q][:20]
        assert got == [(i, scores[i]) for i in order]


def test_top_k_keeps_vectors_with_large_components(spark):
    values = [[3e6, 1.0], [-3e6, 2.5], [0.5, 0.25], [1e19, 1.0], [-1e19, 2.0], [1e308, 0.0], [2.0**53, 7.0], [float("inf"), 1.0], [1.0, None]]
    table = spark.createDataFrame([(i, v, "") for i, v in enumerate(values)], VECTORS)
    found = by_query(exact_top_k(table.withColumn("vector", in_steps(F.col("vector"), 64)), F.lit(True), 8))
    whole = [[math.floor(Fraction(x) * 64) for x in v] if i != 5 else [int(1e308), 0] for i, v in enumerate(values[:7])]
    limit = lambda score: max(-(2**63), min(2**63 - 1, score))
    assert sorted(found) == list(range(7))
    for q, got in found.items():
        scores = {i: limit(sum(a * b for a, b in zip(whole[q], v))) for i, v in enumerate(whole) if i != q}
        assert got == sorted(scores.items(), key=lambda r: (-r[1], r[0]))


def test_multi_index_finds_near_vectors(spark):
    rows, odd = odd_vectors(8, seed=1)
    odd += [(902, [float("nan")] * 8, ""), (903, [float("inf")] * 8, ""), (904, [0.0] * 8, ""), (905, [1.0], "")]
    table = spark.createDataFrame(rows + odd, VECTORS)
    found = by_query(nearest_neighbours(table, F.col("vec_id") % 10 == 0, 10))
    x, hits = np.array([v for _, v, _ in rows]), 0
    assert sorted(found) == list(range(0, 520, 10))
    for q, got in found.items():
        away = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(520), away)).tolist() if i != q][:10]
        hits += len({i for i, _ in got} & set(order))
        assert np.allclose([s for _, s in got], [away[i] for i, _ in got]) and got == sorted(got, key=lambda r: (r[1], r[0]))
    assert hits >= 0.9 * 10 * len(found)
    everything = by_query(nearest_neighbours(table, F.col("vec_id") == 0, 10, probe_share=1.0))
    assert [i for i, _ in everything[0]] == list(range(400, 410))


def test_searches_of_empty_tables(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert nearest_neighbours(empty, F.col("vec_id") == 0, 3).count() == 0
    assert exact_top_k(empty, F.col("vec_id") == 0, 3).count() == 0


def test_archives_give_back_every_page(spark, scratch):
    record = MAGIC.decode() + "Content-Length: 5\r\n\r\nabcde\r\n\r\n"
    html = [None, "", record * 30, "x" * 500, "x" * 500, record + MAGIC.decode(), "é" * 4000, "short", "short", "x" * 500]
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://h/{i}\r\nWARC-Type: x", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    write_archives(pages.coalesce(2), f"{scratch}/archives")
    for chunk in (100, 3000, 1 << 20):
        rows = {r["record_id"]: r for r in read_archives(spark, f"{scratch}/archives", chunk).collect()}
        assert len(rows) == len(html)
        for i, text in enumerate(html):
            data, r = (text or "").encode(), rows[f"<urn:page:{i}>"]
            assert r["payload_bytes"] == len(data) and r["payload_digest"] == f"sha256:{hashlib.sha256(data).hexdigest()}"
            assert (r["record_type"], r["refers_to"]) == (("revisit", "<urn:page:3>") if i in (4, 9) else ("response", None))
            assert bytes(r["payload"]) == (b"" if i in (4, 9) else data)


def test_payloads_that_claim_impossible_lengths_are_no_records(spark, scratch):
    claims = ["9" * 20, "9" * 5000, "0" * 5000 + "3", "99999999", "", "-1", "٣"]
    html = [f"{MAGIC.decode()}Content-Length: {n}\r\n\r\nabc\r\n\r\n" for n in claims]
    pages = spark.createDataFrame([(i, "http://h/", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    write_archives(pages.coalesce(1), f"{scratch}/archives")
    for chunk in (64, 1 << 20):
        rows = read_archives(spark, f"{scratch}/archives", chunk)
        assert sorted(bytes(r["payload"]).decode() for r in rows.collect()) == sorted(html)


def test_chunks_are_read_by_many_tasks(spark, scratch):
    pages = spark.range(200).selectExpr("id as page_id", "'http://h/' as url", "repeat(concat('page ', id, ' '), 100) as html")
    write_archives(pages.coalesce(1), f"{scratch}/archives")
    rows = read_archives(spark, f"{scratch}/archives", 10_000)
    assert rows.count() == 200 and rows.select(F.spark_partition_id()).distinct().count() > 5


def test_pages_with_very_long_urls_are_read_back(spark, scratch):
    urls = ["http://h/0", "http://h/" + "a" * (5 << 19), "http://h/2"]
    pages = spark.createDataFrame([(i, u, f"page {i}") for i, u in enumerate(urls)], "page_id long, url string, html string")
    write_archives(pages.coalesce(1), f"{scratch}/archives")
    for chunk in (1 << 20, 1 << 24):
        rows = read_archives(spark, f"{scratch}/archives", chunk).collect()
        assert sorted((r["target_uri"], bytes(r["payload"])) for r in rows) == sorted((u, b"page %d" % i) for i, u in enumerate(urls))


def test_rules_come_before_the_score(spark):
    urls = ["http://a.net/x", "http://net", "https://WWW.example.net/en/1?x=/", "http://notexample.com/de/", "http://m.example.com/de/#a", None, "no url", "http://casinowin.org/1", "http://quiet.org/1"]
    words = "win quiet example the " * 50
    pages = spark.createDataFrame([(i, u, f"<p>{words}</p>") for i, u in enumerate(urls)] + [(100 + i, f"http://quiet.org/{i}", "") for i in range(50)], "page_id long, url string, html string")
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block"}
    rows = {r["page_id"]: r for r in judge_urls(pages, rules).collect()}
    assert [rows[i]["rule"] for i in range(9)] == ["net/", None, "example.net/en/", None, "example.com/de/", None, None, None, None]
    assert [rows[i]["verdict"] for i in (0, 2, 4, 5, 7, 8)] == ["block", "allow", "block", "allow", "block", "allow"]
    assert (rows[2]["host"], rows[2]["path"], rows[5]["host"], rows[6]["path"]) == ("www.example.net", "/en/1", "", "")


def test_names_split_into_their_most_probable_words():
    counts = {"casino": 10, "win": 50, "sin": 20, "as": 100, "o": 5}
    assert split_name("casinowin", counts, 1000) == ["casino", "win"]
    assert split_name("", counts, 1000) == []
