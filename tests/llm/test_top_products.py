"""Top-k search against multiplying all pairs. All vectors are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import top_products
from ledgerline.llm.common import read_table


def all_products(vectors, queries, k=5):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    ids = np.array(list(whole), np.int64)
    found = []
    for query in sorted(q for q in whole if q in queries):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], whole[int(i)])), int(i)) for i in ids
                        if i != query and len(whole[int(i)]) == len(whole[query]))[:k]
        found += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(scores)]
    return found


@pytest.mark.parametrize("block", [4096, 16])
def test_best_products_of_odd_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(top_products, "BLOCK_VECTORS", block)
    monkeypatch.setattr(top_products, "BLOCK_QUERIES", block)
    rng = np.random.default_rng(4)
    lengths = np.concatenate([np.ones(120), rng.lognormal(0, 2, 120)])
    vectors = [(x / np.linalg.norm(x) * n).tolist() for x, n in zip(rng.standard_normal((240, 6)), lengths)]
    vectors += [vectors[3]] * 4 + [[0.0] * 6, [-1e-9] * 6, None, [None] * 6, [math.nan] * 6, [math.inf] + [0.0] * 5, [1.0, 2.0], [2.0, 1.0], []]
    rows = [(k, v, "x") for k, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, width string")
    found = top_products.top_products(top_products.integer_vectors(table), F.col("vec_id") % 3 == 0).collect()
    assert sorted(map(tuple, found)) == all_products([r[:2] for r in rows], range(0, len(rows), 3))


def test_embeddings_table(spark, sf01):
    rows = [(r["vec_id"], r["embedding"]) for r in read_table(spark, sf01, "embeddings").collect()]
    assert sorted(map(tuple, top_products.search_embeddings(spark, sf01).collect())) == all_products(rows, range(0, 10 ** 6, 50))


def test_large_components_and_empty_tables(spark):
    big = [(0, [2.0 ** 21, 1.0]), (1, [2.0 ** 21, 2.0]), (2, [2.0 ** 21, 1.0])]
    table = spark.createDataFrame(big, "vec_id long, embedding array<double>")
    found = top_products.top_products(top_products.integer_vectors(table), F.lit(True)).collect()
    assert sorted(map(tuple, found)) == all_products(big, range(3))
    assert top_products.top_products(top_products.integer_vectors(table.limit(0)), F.lit(True)).count() == 0
