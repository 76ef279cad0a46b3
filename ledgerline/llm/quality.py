"""Text quality by a generalised additive model with pairwise interactions.

The log odds of a good text are a sum of one lookup table per feature and a few tables
for pairs of features. The tables are learned by cyclic boosting: turn by turn, every feature gets a
shallow tree fitted to what the sum still gets wrong, and the tree's leaves are added to the
feature's table. Then the pairs that explain most of the remainder are boosted in the same
way, with trees of one cut in each direction.

A table can be read: it says what a feature does to the score at each value. Scoring looks
the bins of a text up and adds, for whole batches at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import held_out, labelled_sample, read_table, stored
from ledgerline.llm.grams import WordHashes, batches_of

#: Labelled documents to learn from, at most.
SAMPLE_ROWS = 20_000
BINS = 32
ROUNDS, PAIR_ROUNDS, PAIRS = 150, 50, 6
LEARNING_RATE = 0.15
#: Least number of rows in a leaf, and what keeps small leaves near zero.
LEAF_ROWS, RIDGE = 5, 2.0
THRESHOLD = 0.7

FEATURES = ["words", "word length", "capitals", "digits", "exclamations", "bars", "other signs", "stops and commas",
            "repeated words", "different words", "lines"]
_SIGNS = b"#$%&*+/<=>@[\\]^_`{}~"


def byte_classes() -> np.ndarray:
    """For each byte the number of the feature that counts it, 0 for none."""
    classes = np.zeros(256, np.uint8)
    for feature, characters in ((2, range(65, 91)), (3, range(48, 58)), (4, b"!"), (5, b"|"), (6, _SIGNS), (7, b".,"), (10, b"\n")):
        classes[list(characters)] = feature
    return classes


class TextFeatures:
    """Shares and counts that describe the form of texts, whatever their language."""

    def __init__(self) -> None:
        self.hashes, self.classes = WordHashes(), byte_classes()

    def __call__(self, contents: list[bytes]) -> np.ndarray:
        """A row of ``FEATURES`` per text."""
        return np.concatenate([self._of(contents[part]) for part in batches_of(contents)]) if contents else np.empty((0, len(FEATURES)))

    def _of(self, contents: list[bytes]) -> np.ndarray:
        out = np.zeros((len(contents), len(FEATURES)))
        words, bounds = self.hashes(contents)
        count = np.diff(bounds)
        text = np.repeat(np.arange(len(contents)), count)
        size = np.array([len(c) for c in contents])
        kinds = self.classes[np.frombuffer(b"".join(contents), np.uint8)]
        marked = np.flatnonzero(kinds)
        owner = np.searchsorted(np.cumsum(size), marked, "right")
        table = np.bincount(owner * 16 + kinds[marked], minlength=16 * len(contents)).reshape(-1, 16)
        for feature in (2, 3, 4, 5, 6, 7):
            out[:, feature] = table[:, feature] / np.maximum(size, 1)
        again = np.flatnonzero((words[1:] == words[:-1]) & (text[1:] == text[:-1]))
        ordered = np.lexsort((words, text))
        new = np.ones(len(words), bool)
        new[1:] = (words[ordered][1:] != words[ordered][:-1]) | (text[1:] != text[:-1])
        some = np.maximum(count, 1)
        out[:, 0] = np.log1p(count)
        out[:, 1] = size / some
        out[:, 8] = np.bincount(text[again], minlength=len(contents)) / some
        out[:, 9] = np.bincount(text[new], minlength=len(contents)) / some
        out[:, 10] = table[:, 10] / some
        return out


def _gain(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient * gradient / (weight + RIDGE)


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, rows: np.ndarray, depth: int = 2) -> np.ndarray:
    """Values per bin of a tree with at most ``2 ** depth`` leaves over ordered bins."""
    if depth and len(rows) > 1:
        g, w, n = np.cumsum(gradient), np.cumsum(weight), np.cumsum(rows)
        gains = _gain(g[:-1], w[:-1]) + _gain(g[-1] - g[:-1], w[-1] - w[:-1])
        gains[(n[:-1] < LEAF_ROWS) | (n[-1] - n[:-1] < LEAF_ROWS)] = -1
        cut = int(np.argmax(gains)) + 1
        if gains[cut - 1] > _gain(g[-1], w[-1]):
            return np.concatenate([shallow_tree(gradient[part], weight[part], rows[part], depth - 1) for part in (slice(cut), slice(cut, None))])
    return np.full(len(rows), gradient.sum() / (weight.sum() + RIDGE))


def best_cross(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values per cell of the best tree with one cut in each of two directions."""
    def quarters(x: np.ndarray) -> np.ndarray:
        c = x.cumsum(0).cumsum(1)
        low = c[:-1, :-1]
        return np.stack([low, c[:-1, -1:] - low, c[-1:, :-1] - low, c[-1, -1] - c[:-1, -1:] - c[-1:, :-1] + low])

    g, w = quarters(gradient), quarters(weight)
    gains = _gain(g, w).sum(axis=0)
    a, b = np.unravel_index(np.argmax(gains), gains.shape)
    values = (g[:, a, b] / (w[:, a, b] + RIDGE)).reshape(2, 2)
    sides = [np.arange(n) > cut for n, cut in zip(gradient.shape, (a, b))]
    return float(gains[a, b]), values[np.ix_(sides[0].astype(int), sides[1].astype(int))]


class AdditiveModel:
    """Lookup tables per feature and per pair of features; their sum is the log odds of label 1."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self.edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T] if len(x) else []
        share = (y.sum() + 1) / (len(y) + 2)
        self.intercept = float(np.log(share / (1 - share)))
        self.tables = [np.zeros(len(edges) + 1) for edges in self.edges]
        self.pairs: dict[tuple[int, int], np.ndarray] = {}
        if len(set(y)) < 2:
            return
        bins = self._bins(x)
        total = np.full(len(y), self.intercept)

        def left(cells: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-total))
            return np.bincount(cells, y - p, n), np.bincount(cells, p * (1 - p), n), np.bincount(cells, minlength=n)

        for _ in range(ROUNDS):
            for table, column in zip(self.tables, bins):
                step = LEARNING_RATE * shallow_tree(*left(column, len(table)))
                table += step
                total += step[column]
        shapes = {(a, b): (len(self.tables[a]), len(self.tables[b])) for a, b in combinations(range(len(bins)), 2)
                  if min(len(self.tables[a]), len(self.tables[b])) > 1}
        cells = {(a, b): bins[a] * shape[1] + bins[b] for (a, b), shape in shapes.items()}

        def cross(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
            g, w, _ = left(cells[pair], shapes[pair][0] * shapes[pair][1])
            return best_cross(g.reshape(shapes[pair]), w.reshape(shapes[pair]))

        for pair in sorted(shapes, key=lambda pair: -cross(pair)[0])[:PAIRS]:
            self.pairs[pair] = np.zeros(shapes[pair])
        for _ in range(PAIR_ROUNDS):
            for pair, table in self.pairs.items():
                step = LEARNING_RATE * cross(pair)[1]
                table += step
                total += step.ravel()[cells[pair]]

    def _bins(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(edges, column, "right") for edges, column in zip(self.edges, x.T)]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        bins = self._bins(x)
        total = np.full(len(x), self.intercept)
        for table, column in zip(self.tables, bins):
            total += table[column]
        for (a, b), table in self.pairs.items():
            total += table[bins[a], bins[b]]
        return 1 / (1 + np.exp(-total))


def _contents(texts: pd.Series) -> list[bytes]:
    return [(text or "").encode() for text in texts]


def quality_scores(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``documents`` with ``text_quality`` (0 to 1), learned from ``labels`` (``doc_id``, ``quality``).

    All rows and columns stay. NULL and empty texts are scored like any other, as texts without
    words. Without labels to learn from, every score is 0.5.
    """
    sample = stored(labelled_sample(documents, labels, "quality", sample_rows), "quality-sample")

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features = TextFeatures()
        for batch in batches:
            yield pd.DataFrame({"features": list(features(_contents(batch["text"]))), "label": batch["label"]})

    rows = sample.mapInPandas(describe, "features array<double>, label int").collect()
    model = AdditiveModel(np.array([r["features"] for r in rows]).reshape(-1, len(FEATURES)), np.array([r["label"] for r in rows], float))

    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        features = TextFeatures()
        for series in texts:
            yield pd.Series(model.score(features(_contents(series))))

    return documents.select(*[c for c in documents.columns if c != "text_quality"],
                            F.pandas_udf(score, "double")("text").alias("text_quality"))


def score_quality(spark: SparkSession, tables: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for all documents."""
    scored = quality_scores(read_table(spark, tables, "documents").select("doc_id", "text"), read_table(spark, tables, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("text_quality").alias("score"),
                         (F.col("text_quality") >= THRESHOLD).cast("int").alias("predicted"))
