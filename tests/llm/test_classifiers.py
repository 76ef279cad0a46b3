"""Toxicity and quality scores on held-out labels and on rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ledgerline.llm import quality, toxicity
from ledgerline.llm.common import read_table
from ledgerline.llm.toxicity import Lexicon, one_edit_away, quoted, spelling_trie

#: Invented insults, so that no real ones are needed.
INSULTS = ["grolkpate", "snivvelor", "zumptoad"]


def held_out_accuracy(rows, labels, label):
    known = {r["doc_id"]: r[label] for r in labels.collect() if r[label] is not None}
    judged = [r["predicted"] == known[r["doc_id"]] for r in rows if r["held_out"] and r["doc_id"] in known]
    return sum(judged) / len(judged)


def test_one_edit_away():
    trie = spelling_trie(["moron", "clown"])
    alphabet = "clownmrx"
    for word in ("moron", "clown"):
        edits = {word[:k] + word[k + 1:] for k in range(len(word))}
        edits |= {word[:k] + c + word[k + d:] for k in range(len(word) + 1) for c in alphabet for d in (0, 1)}
        edits |= {word[:k] + word[k + 1] + word[k] + word[k + 2:] for k in range(len(word) - 1)}
        assert all(one_edit_away(edit, trie) == word for edit in edits - {word})
    assert not any(one_edit_away(word, trie) for word in ("", "m", "morons!", "colwnx", "mornoo", "xmorox"))


def test_quotation_marks():
    assert quoted('he said "you ', ' there" and') and quoted("er rief „du ", "“ und")
    assert not quoted("you ", " there") and not quoted('"quiet" and then ', ' "no"') and not quoted('"you ', " there")


def test_misspelled_and_quoted_terms_count_less():
    lexicon = Lexicon({"grolkpate": 5.0}, {"zump": 4.0}, frozenset({"grolkpale"}))
    plain = lexicon.total("you Grolkpate there")
    assert plain == 5 and lexicon.total("a zumptoad") == 4 and lexicon.total("a grolkpale") == lexicon.total(None) == 0
    assert 0 < lexicon.total("you grolkpatte there") < plain
    assert 0 < lexicon.total('she wrote "you grolkpate there" again') < plain


def test_misspelled_stems_with_any_ending():
    lexicon = Lexicon({"snivvelor": 3.0}, {"snivvel": 4.0, "zump": 4.0}, frozenset({"snivels"}))
    assert lexicon.total("snivvelor") == lexicon.total("snivveling") == 4
    for word in ("snivelor", "snivelings", "nivveling", "sinvveling", "xsnivveling", "snivvleing", "snivval"):
        assert 0 < lexicon.total(word) < 4, word
    assert not any(lexicon.total(word) for word in ("snivels", "snavveding", "jumping"))


def test_learned_words_with_a_stem_are_found_misspelled(spark):
    random.seed(3)
    words = ["".join(random.choices("abdefimnorstu", k=random.randint(2, 7))) for _ in range(300)]
    rows = []
    for k in range(400):  # the endings of an invented insult, as in a language that inflects it
        insults = [f"zumptoad{random.choice(['en', 'er', 'es', 'em', 'ish', 'ly'])}" for _ in range(3 if k % 4 == 0 else 0)]
        text = random.choices(words, k=30) + insults
        random.shuffle(text)
        rows.append((" ".join(text), int(k % 4 == 0)))
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, label int"))
    assert lexicon.stems and "zumptoaden" in lexicon.words
    assert all(0 < lexicon.total(word) < lexicon.total("zumptoaden") for word in ("zumptaoden", "umptoaden", "zumtoadest"))


def test_every_learned_term_stays(spark):
    random.seed(5)
    terms = sorted({"".join(random.choices("abdefghikmnoprstuz", k=9)) for _ in range(4000)})
    toxic = [" ".join(random.sample(terms, len(terms))) for _ in range(40)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame([(t, 1) for t in toxic] + [("good day", 0)] * 60, "text string, label int"))
    assert all(lexicon.spelled(term) > 0 for term in terms)


def test_all_clean_words_near_a_term_are_ordinary(spark):
    near = ["grolkpate"[:k] + c + "grolkpate"[k + 1:] for k in range(9) for c in "bcdfhijmnquvwxyz"]
    rows = [(f"w{k} grolkpate", 1) for k in range(50)] + [(f"a {word}", 0) for word in near]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, label int"))
    assert lexicon.total("grolkpate") and lexicon.total("grolkpatte") and lexicon.ordinary == set(near)


@pytest.fixture(scope="module")
def made_up(spark):
    random.seed(2)
    words = ["".join(random.choices("abdefimnorstu", k=random.randint(2, 7))) for _ in range(300)]
    rows, labels = [], []
    for doc_id in range(400):
        text = random.choices(words, k=30)
        toxic = doc_id % 4 == 0
        for _ in range(3 if toxic else 0):
            text.insert(random.randrange(30), random.choice(INSULTS))
        rows.append((doc_id, " ".join(text), "x"))
        labels.append((doc_id, int(toxic)))
    rows += [(400, None, "x"), (401, "", "x"), (402, "you grolkpate " * 20_000, "x"), (403, "what a grolkpatte and zumptoda", "x"), (0, rows[0][1], "x")]
    labels += [(1, 0), (2, None), (None, 1), (999, 1)]
    return (spark.createDataFrame(rows, "doc_id long, text string, toxicity string"), spark.createDataFrame(labels, "doc_id long, toxic int"))


def test_learned_toxicity(made_up):
    documents, labels = made_up
    found = [(r["doc_id"], r["toxicity"]) for r in toxicity.toxicity_scores(documents, labels).collect()]
    assert len(found) == 405
    scores = dict(found)
    assert all((scores[k] >= toxicity.THRESHOLD) == (k % 4 == 0) for k in range(400))
    assert scores[402] > 0.9 and scores[403] > 0.3 and scores[400] == scores[401] < 0.3


def test_toxicity_without_labels_or_documents(made_up):
    documents, labels = made_up
    assert all(r["toxicity"] < 0.3 for r in toxicity.toxicity_scores(documents, labels.limit(0)).collect())
    assert toxicity.toxicity_scores(documents.limit(0), labels).count() == 0


def test_toxicity_on_held_out_documents(spark, sf01):
    rows = toxicity.score_toxicity(spark, sf01).collect()
    assert len(rows) == read_table(spark, sf01, "documents").count()
    assert held_out_accuracy(rows, read_table(spark, sf01, "labels"), "toxic") >= 0.93


def test_quality_on_held_out_documents(spark, sf01):
    rows = quality.score_quality(spark, sf01).collect()
    assert len(rows) == read_table(spark, sf01, "documents").count()
    assert held_out_accuracy(rows, read_table(spark, sf01, "labels"), "quality") >= 0.95


def test_features_of_single_texts():
    texts = ["Ab ab, ab ab", "A1!|#\nx", "", " \n", "né " * 300_000]
    found = quality.TextFeatures()([text.encode() for text in texts])
    one, two = (dict(zip(quality.FEATURES, row)) for row in found[:2])
    assert one["repeated words"] == 1 / 4 and one["different words"] == 3 / 4 and one["capitals"] == 1 / 12
    assert all(two[name] == 1 / 7 for name in ("capitals", "digits", "exclamations", "bars", "other signs"))
    assert two["lines"] == 1 / 2 and not found[2].any() and found[4][8] > 0.99
    assert np.allclose(found, [quality.TextFeatures()([text.encode()])[0] for text in texts])


def test_model_learns_curves_and_interactions():
    rng = np.random.default_rng(1)
    x = rng.uniform(-1, 1, (6000, 4))
    y = ((np.abs(x[:, 0]) < 0.4) | (x[:, 1] * x[:, 2] > 0.1)).astype(float)
    model = quality.AdditiveModel(x[:4000], y[:4000])
    assert (1, 2) in model.pairs
    assert ((model.score(x[4000:]) >= 0.5) == y[4000:]).mean() > 0.93


def test_quality_of_odd_rows(spark):
    documents = spark.createDataFrame(
        [(k, "calm words in a row of text" if k % 2 else "LOUD!! WORDS!! LOUD!!", "x") for k in range(80)]
        + [(80, None, "x"), (81, "", "x"), (1, "calm words in a row of text", "x")], "doc_id long, text string, text_quality string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(60)] + [(3, None), (None, 1)], "doc_id long, quality int")
    rows = quality.quality_scores(documents, labels).collect()
    assert len(rows) == 83 and all(0 <= r["text_quality"] <= 1 for r in rows)
    assert all((r["text_quality"] > 0.7) == (r["doc_id"] % 2 == 1) for r in rows if r["doc_id"] < 80)
    assert {r["text_quality"] for r in quality.quality_scores(documents, labels.limit(0)).collect()} == {0.5}
    assert quality.quality_scores(documents.limit(0), labels).count() == 0
