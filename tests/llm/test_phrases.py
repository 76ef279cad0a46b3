"""Phrases against counting all of them in plain Python. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from ledgerline.llm import phrases
from ledgerline.llm.common import read_table


def expected(documents, least, best):
    """The rows of the result for ``documents``, ``(text, lang)``."""
    counts, totals = Counter(), Counter()
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for text, lang in documents:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", words[k:k + n]) for n in range(1, 5) for k in range(len(words) - n + 1))
    candidates = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    inside = defaultdict(int)
    for (lang, words), a in candidates.items():
        for n in range(2, len(words)):
            for k in range(len(words) - n + 1):
                inside[lang, words[k:k + n]] = max(inside[lang, words[k:k + n]], a)
    rows = defaultdict(list)
    for (lang, words), a in candidates.items():
        if 100 * inside[lang, words] >= 80 * a:
            continue
        score, _, left, right = min((2_000_000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]), k, counts[lang, words[:k]], counts[lang, words[k:]])
                                    for k in range(1, len(words)))
        rows[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return {(lang, k + 1, phrase.decode(), -a, left, right, totals[lang], -score)
            for lang, found in rows.items() for k, (score, a, phrase, left, right) in enumerate(sorted(found)[:best])}


def test_intervals_list_every_phrase():
    rng = np.random.default_rng(2)
    for longest in (1, 2, 4):
        words, next_too = rng.integers(1, 5, 400), rng.random(400) < 0.8
        next_too[-1] = False
        wanted = Counter()
        for start in range(400):
            for length in range(1, longest + 1):
                if length > 1 and not next_too[start + length - 2]:
                    break
                wanted[tuple(words[start:start + length].tolist())] += 1
        found = {tuple(words[place:place + length].tolist()): count for length, places, counts in phrases.phrase_intervals(words, next_too, longest)
                 for place, count in zip(places.tolist(), counts.tolist())}
        assert found == wanted


def made_up_documents():
    rng = random.Random(4)
    vocabulary = [f"w{k}" for k in range(60)] + ["É", "é", "Ab", "aB", "\x00x", "日本"]
    fixed = ["new york city", "in spite of the", "ab ab ab", "New\tYork", "machine learning"]
    texts = []
    for _ in range(400):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(vocabulary) for _ in range(rng.randint(1, 40))]
        texts.append(("".join(part + rng.choice([" ", " ", "  ", ", ", ".", "\n", "\t"]) for part in parts), rng.choice(["en", "de", None, "und"])))
    return texts + [(None, "en"), ("", None), (" \n.", "fr"), ("a b " * 20_000, "xx"), *[("the same again", "en")] * 40]


@pytest.mark.parametrize("shard, bits", [(phrases.SHARD_BYTES, phrases.SET_BITS), (3000, 1 << 16)])
def test_collocations(spark, monkeypatch, shard, bits):
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard)
    monkeypatch.setattr(phrases, "SET_BITS", bits)
    documents = made_up_documents()
    table = spark.createDataFrame([(k, *row, "x", 1) for k, row in enumerate(documents)], "doc_id long, text string, lang string, phrase string, a int")
    for best in (2000, 5):
        assert {tuple(r) for r in phrases.collocations(table, best).collect()} == expected(documents, 30, best)


def test_collocations_of_the_documents_table(spark, sf01):
    documents = [(r["text"], r["lang"]) for r in read_table(spark, sf01, "documents").collect()]
    found = {tuple(r) for r in phrases.find_collocations(spark, sf01).collect()}
    assert found == expected(documents, 30, 2000) and len(found) > 100


def test_frequent_hashes_travel_in_short_arrays(spark):
    rng = np.random.default_rng(5)
    hashes = rng.integers(0, 1 << 63, 60_000).astype(np.uint64)
    shards = [phrases.hashes_by_block(part, np.full(len(part), n)) for part, n in ((hashes, 20), (hashes[:20_000], 9), (hashes[:9_000], 1))]
    assert all(sum(map(len, shard["hashes"])) + sum(map(len, shard["occurrences"])) == 8 * n for shard, n in zip(shards, (60_000, 20_000, 9_000)))
    table = spark.createDataFrame(pd.concat(shards), "block int, hashes binary, occurrences binary")
    found = phrases.in_set(phrases.frequent_set(table, 30), hashes)
    assert found[:9_000].all() and found[9_000:].sum() < 50


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
