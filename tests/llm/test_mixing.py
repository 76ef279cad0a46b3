"""Mixing sources: targets, quotas and the documents taken. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerline.llm import mixing
from ledgerline.llm.common import read_table


def test_targets_share_all_words_and_stop_at_the_limit():
    assert mixing.targets([100, 100, 100], [1, 2, 3]) == [50, 100, 150]
    assert mixing.targets([1000, 10, 190], [1, 2, 3]) == [600, 30, 570]
    assert mixing.targets([0, 10], [3, 1]) == [0, 10]
    assert mixing.targets([], []) == []


def test_shards_hold_exactly_the_quotas_wherever_they_are_worked_out():
    quotas = np.array([500, 3, 0, 97, 1200])
    whole = {s: (first.tolist(), blocks.tolist()) for s, first, blocks in mixing.shard_quotas(quotas, 37, range(37))}
    apart = {s: (first.tolist(), blocks.tolist()) for k in range(0, 37, 5) for s, first, blocks in mixing.shard_quotas(quotas, 37, range(k, min(37, k + 5)))}
    assert whole == apart and len(whole) == 37
    upto = np.zeros_like(quotas)
    for shard in range(37):
        first, blocks = whole[shard]
        assert first == upto.tolist() and abs(sum(blocks) - quotas.sum() / 37) <= 1
        upto += blocks
    assert (upto == quotas).all()


@pytest.fixture(params=[(50_000, 100), (400, 5)])
def small_blocks(monkeypatch, request):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", request.param[0])
    monkeypatch.setattr(mixing, "SHARD_BLOCKS", request.param[1])


def check_mix(rows, texts):
    """``rows``: (doc_id, size, source_size, target, taken); ``texts``: {doc_id: (text, source)}."""
    sizes = {k: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for k, (text, _) in texts.items()}
    by_source, taken, largest = Counter(), Counter(), defaultdict(int)
    for k, (_, source) in texts.items():
        by_source[source] += sizes[k]
        largest[source] = max(largest[source], sizes[k])
    order = sorted(by_source, key=lambda s: (s is None, s or ""))
    aims = dict(zip(order, mixing.targets([by_source[s] for s in order], [k % 3 + 1 for k in range(len(order))])))
    assert sorted(r[0] for r in rows) == sorted(texts)
    for doc_id, size, source_size, target, words in rows:
        source = texts[doc_id][1]
        assert (size, source_size) == (sizes[doc_id], by_source[source]) and target == pytest.approx(aims[source])
        assert 0 <= words <= 3 * size and (not size or words % size == 0)
        taken[source] += words
    for source, aim in aims.items():
        assert abs(taken[source] - aim) <= largest[source] / 2 + 1


def made_up_texts():
    random.seed(6)
    texts = {k: (" ".join(["w"] * int(random.expovariate(1 / 60))), random.choice(["a", "b", "c", "B", None, "a", "a"])) for k in range(600)}
    return texts | {600: (None, "a"), 601: ("", "only empty"), 602: ("x\x0by\x85z\xa0", "tiny"), 603: ("w " * 9000, "b")}


def test_taken_words_come_near_the_targets(spark, scratch_dir, small_blocks):
    texts = made_up_texts()
    spark.createDataFrame([(k, *row, "t") for k, row in texts.items()], "doc_id long, text string, source string, taken string").write.parquet(f"{scratch_dir}/documents.parquet")
    rows = [tuple(r) for r in mixing.mix_sources(spark, scratch_dir).collect()]
    check_mix(rows, texts)
    assert sorted(rows) == sorted(tuple(r) for r in mixing.mix_sources(spark, scratch_dir).collect())


def test_the_mix_holds_what_is_taken(spark, small_blocks):
    texts = made_up_texts()
    documents = spark.createDataFrame([(k, *row) for k, row in texts.items()], "doc_id long, text string, source string")
    found = mixing.mixed_documents(documents).collect()
    check_mix([(k, *r) for k, *r in expected_rows(found, texts)], texts)
    places = defaultdict(list)
    for r in found:
        places[r["shard"]].append(r["position"])
    assert all(sorted(positions) == list(range(len(positions))) for positions in places.values())


def expected_rows(found, texts):
    """The rows of :func:`check_mix` for a mix, with sizes counted from the texts."""
    sizes = {k: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for k, (text, _) in texts.items()}
    by_source = Counter()
    for k, (_, source) in texts.items():
        by_source[source] += sizes[k]
    order = sorted(by_source, key=lambda s: (s is None, s or ""))
    aims = dict(zip(order, mixing.targets([by_source[s] for s in order], [k % 3 + 1 for k in range(len(order))])))
    times = Counter(r["doc_id"] for r in found)
    return [(k, sizes[k], by_source[source], aims[source], times[k] * sizes[k]) for k, (_, source) in texts.items()]


def test_mixing_the_documents_table(spark, sf001):
    texts = {r["doc_id"]: (r["text"], r["source"]) for r in read_table(spark, sf001, "documents").collect()}
    check_mix([tuple(r) for r in mixing.mix_sources(spark, sf001).collect()], texts)


def test_missing_and_repeated_rows(spark):
    rows = [(None, "a b", "s")] * 3 + [(None, None, None)] * 2
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert Counter(r["text"] for r in mixing.mixed_documents(documents).collect())["a b"] == 3
    assert mixing.mixed_documents(documents.limit(0)).count() == 0
