"""Near-duplicate vectors and texts against comparing all pairs. All texts and vectors are made up."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from ledgerline.llm import near_texts, near_vectors, pairs
from ledgerline.llm.common import read_table


def all_pairs(ids, linked):
    """``{id: (links, smallest connected id)}`` by plain search."""
    found = {}
    for k, doc_id in enumerate(ids):
        seen, todo = {k}, [k]
        while todo:
            for other in np.flatnonzero(linked[todo.pop()]):
                if other not in seen:
                    seen.add(int(other))
                    todo.append(int(other))
        found[doc_id] = (int(linked[k].sum()), min(ids[x] for x in seen))
    return found


def grams(text):
    words = (text or "").split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def texts_with_copies(rng):
    vocabulary = [f"w{k}" for k in range(3000)]
    texts = [None, "", "  \n ", "one two", "one two", "one  two", "one two three"]
    for _ in range(12):
        base = rng.choice(vocabulary, rng.integers(60, 400)).tolist()
        texts.append(" ".join(base))
        for _ in range(rng.integers(0, 12)):
            words = list(base)
            for place in rng.integers(0, len(words), rng.integers(0, 5)):
                words[place] = str(rng.choice(vocabulary))
            texts.append(" ".join(words))
    texts += [" ".join(rng.choice(vocabulary, 80)) for _ in range(40)] + ["long " + " ".join(rng.choice(vocabulary, 30_000))] * 2
    return texts


@pytest.mark.parametrize("block", [near_texts.BLOCK_GRAMS, 2000])
def test_near_texts_find_all_links(spark, monkeypatch, block):
    monkeypatch.setattr(near_texts, "BLOCK_GRAMS", block)
    texts = texts_with_copies(np.random.default_rng(5))
    ids = [(37 * k) % 1009 for k in range(len(texts))]
    sets = [grams(text) for text in texts]
    linked = np.array([[i != j and bool(a and b) and len(a & b) / len(a | b) >= 0.8 for j, b in enumerate(sets)]
                       for i, a in enumerate(sets)])
    rows = near_texts.near_texts(spark.createDataFrame(
        [(i, t, "x", 1) for i, t in zip(ids, texts)], "doc_id long, text string, buckets string, id int")).collect()
    assert {r["doc_id"]: (r["n_links"], r["component_id"]) for r in rows} == all_pairs(ids, linked)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows) and len(rows) == len(texts)


def test_texts_that_share_an_id(spark):
    words = [f"w{k}" for k in range(300)]
    one, two, three = (" ".join(words[k:k + 100]) for k in (0, 100, 200))
    rows = [(1, one), (1, two), (1, three), (2, one + " x"), (3, two + " x"), (4, three + " x"), (5, one), (6, "y " + two), (6, two + " z")]
    documents = spark.createDataFrame([(k, t, "en", "a", len(t)) for k, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    found = near_texts.near_texts(documents).collect()
    assert sorted((r["doc_id"], r["n_links"], r["component_id"]) for r in found) == [
        (1, 1, 1), (1, 2, 1), (1, 3, 1), (2, 2, 1), (3, 3, 1), (4, 1, 1), (5, 2, 1), (6, 3, 1), (6, 3, 1)]
    kept = corpus_pipeline.drop_near_duplicates(spark, documents, "")
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == sorted(rows[:3])
    both = documents.where("doc_id = 6")
    assert corpus_pipeline.drop_near_duplicates(spark, both, "").count() == 1


@pytest.mark.parametrize("trees, length", [(16, 5), (near_texts.TREES, 7), (32, 8)])
def test_prefix_length_follows_from_the_recall(trees, length):
    assert near_texts.longest_prefix(0.8, 0.995, trees) == length
    assert 1 - (1 - 0.8 ** length) ** trees >= 0.995 > 1 - (1 - 0.8 ** (length + 1)) ** trees


def test_links_of_the_documents_table(spark, sf01):
    """Every pair of documents with a common 5-gram is compared. At least 99 % of the links must be found, and no others."""
    documents = read_table(spark, sf01, "documents")
    sets = {r["doc_id"]: grams(r["text"]) for r in documents.select("doc_id", "text").collect()}
    holders, common, expected = defaultdict(list), Counter(), Counter()
    for doc_id, found in sets.items():
        for gram in found:
            common.update((other, doc_id) for other in holders[gram])
            holders[gram].append(doc_id)
    for (a, b), shared in common.items():
        if shared / (len(sets[a]) + len(sets[b]) - shared) >= 0.8:
            expected.update((a, b))
    rows = {r["doc_id"]: r["n_links"] for r in near_texts.near_texts(documents).collect()}
    assert rows.keys() == sets.keys() and all(n <= expected[k] for k, n in rows.items())
    assert sum(rows.values()) >= 0.99 * sum(expected.values()) > 0


def vectors_with_copies(rng):
    vectors = [None, [], [0.0, 0.0], [float("nan"), 1.0], [float("inf"), 1.0], [None, 1.0], [1.0, 0.0], [2.0, 0.0], [-1.0, 0.0]]
    for size in (1, 2, 60):
        base = rng.standard_normal(24)
        vectors += [(base + 0.1 * rng.standard_normal(24)).tolist() for _ in range(size)]
    vectors += [vectors[-1]] * 3 + rng.standard_normal((100, 24)).tolist()
    return vectors


@pytest.mark.parametrize("block", [near_vectors.BLOCK_VECTORS, 7])
def test_near_vectors_find_the_links(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", block)
    vectors = vectors_with_copies(np.random.default_rng(6))
    ids = [(37 * k) % 1009 for k in range(len(vectors))]

    def cosine(a, b):
        if not a or not b or len(a) != len(b) or None in a + b:
            return 0
        a, b = np.array(a), np.array(b)
        with np.errstate(all="ignore"):
            value = a @ b / np.sqrt((a @ a) * (b @ b))
        return value if np.isfinite(value) else 0

    linked = np.array([[i != j and cosine(a, b) >= 0.95 for j, b in enumerate(vectors)] for i, a in enumerate(vectors)])
    rows = near_vectors.near_vectors(spark.createDataFrame(
        [(i, v, 1) for i, v in zip(ids, vectors)], "vec_id long, embedding array<double>, copies int")).collect()
    expected = all_pairs(ids, linked)
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in rows}
    assert len(rows) == len(vectors)
    assert all(found[i][0] <= expected[i][0] for i in ids)
    assert sum(n for n, _ in found.values()) >= 0.98 * sum(n for n, _ in expected.values())
    assert all(found[i][1] == expected[i][1] for i in ids if expected[i][0] > 2 or not expected[i][0])


def test_rows_without_an_id(spark):
    large = (1 << 60) + 1
    vectors = spark.createDataFrame([(None, [1.0, 0.0]), (None, [1.0, 0.01]), (large, [0.0, 1.0]), (None, [0.01, 1.0]), (7, [-1.0, 0.0])],
                                    "vec_id long, embedding array<double>").coalesce(1)
    rows = [tuple(r) for r in near_vectors.near_vectors(vectors).collect()]
    assert sorted(rows, key=str) == sorted([(None, 1, None, True)] * 2 + [(large, 1, large, True), (None, 1, large, False), (7, 0, 7, True)], key=str)
    one, two = (" ".join(f"{name}{k}" for k in range(100)) for name in "ab")
    documents = spark.createDataFrame([(None, one), (None, one + " x"), (large, two), (None, two + " x"), (None, two), (None, None)],
                                      "doc_id long, text string").coalesce(1)
    rows = [(r["doc_id"], r["n_links"], r["component_id"]) for r in near_texts.near_texts(documents).collect()]
    assert sorted(rows, key=str) == sorted([(None, 1, None)] * 2 + [(large, 2, large)] + [(None, 2, large)] * 2 + [(None, 0, None)], key=str)
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, documents, "").collect()]
    assert len(kept) == 3 and (large, two) in kept and (None, None) in kept


def test_empty_tables(spark):
    assert near_texts.near_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert near_vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_smallest_connected_follows_chains():
    linked = np.zeros((5, 5), bool)
    for a, b in ((0, 3), (3, 1), (2, 4)):
        linked[a, b] = linked[b, a] = True
    assert pairs.smallest_connected(linked, np.array([9, 5, 7, 8, 6])).tolist() == [5, 5, 6, 5, 6]
