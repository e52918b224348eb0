"""Exact inner-product search against products with every vector."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from mailpulse.llm import inner_products, queries

SCHEMA = "vec_id long, embedding array<float>, score int"


def brute_force(rows, is_query, k):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    found = []
    for q in filter(is_query, whole):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        found += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("spread", [0.0, 2.0])
def test_results_match_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(inner_products, "SHARD", 100)
    monkeypatch.setattr(inner_products, "STEPS", (8, 32))
    monkeypatch.setattr(inner_products, "BLOCK", 20)
    draw = random.Random(3)
    rows = []
    for i in range(600):
        length = math.exp(draw.gauss(0, spread))
        rows.append((i, [round(length * draw.gauss(0, 1 / (1 + d)) * 64) / 64 for d in range(9)]))
    rows += [(600 + i, rows[7][1]) for i in range(50)] + [(700, [0.0] * 9)]  # ties, and a zero vector
    odd = [
        (900, None), (901, []), (902, [1.0] * 4), (903, [float("nan")] * 9), (904, [float("inf")] * 9),
        (905, [None] * 9), (906, [3e38] * 9), (None, [9.0] * 9), rows[0], rows[0],
    ]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], SCHEMA)
    found = inner_products.largest_products(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, lambda i: i % 10 == 0, 5)


def test_large_components_give_exact_scores(spark):
    rows = [(i, [200_000.0 + i / 256, 100_000.0, -150_000.0 + i]) for i in range(20)]
    table = spark.createDataFrame([(i, v) for i, v in rows], "vec_id long, embedding array<double>")
    found = inner_products.largest_products(table, F.col("vec_id") == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, lambda i: i == 0, 5)


def test_few_or_no_vectors(spark):
    two = spark.createDataFrame([(0, [1.0, 2.0], 1), (1, [0.5, -1.0], 1)], SCHEMA)
    assert [tuple(r) for r in inner_products.largest_products(two, F.col("vec_id") == 0).collect()] == [(0, 1, 1, -98304)]
    for few in (two.limit(0), two.where("vec_id = 0")):
        assert inner_products.largest_products(few, F.col("vec_id") == 0).count() == 0


def test_search_job_matches_brute_force(spark, tiny_dir):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{tiny_dir}/embeddings.parquet").collect()]
    found = queries.inner_products(spark, tiny_dir).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, lambda i: i % 50 == 0, 5)
