"""Toxicity scores from a learned lexicon that also catches misspelled terms.

The lexicon is learned from labelled documents: words, and word beginnings with many endings, that
occur in many contexts of toxic documents and hardly in others. Counting contexts (the
words before a term) instead of occurrences keeps the vocabulary of one often copied
document out.

A word that is not in the lexicon is run through a Levenshtein automaton for each
spelling, all at once: the automaton walks the trie of the terms and gives up a branch as soon as no
term below it can be within one edit. Word beginnings are in the trie too and may be followed by any
ending. Words and beginnings that occur in clean documents are no misspellings.

A term counts less where the text around it quotes it. A document's score is a logistic
function of the sum.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import held_out, labelled_sample, logistic_fit, read_table, stored

#: Labelled documents to learn from, at most.
SAMPLE_ROWS = 20_000
#: Least log ratio between a term's frequency in toxic and in clean documents.
LEAST_WEIGHT = 2.5
LEAST_CONTEXTS, LEAST_CONTEXT_SHARE = 4, 0.005
STEM_LENGTHS, STEM_WORDS = range(3, 9), 5
MISSPELLED_LENGTH = 5
#: What a misspelled and a quoted term count, as parts of a plain one.
MISSPELLED, QUOTED = 0.7, 0.1
#: Characters on either side of a term in which quotation marks are looked for.
WINDOW = 80
THRESHOLD = 0.3

WORD = re.compile(r"\w+")
OPENING, CLOSING = re.compile('["“„«‹]'), re.compile('["”“»›]')


def spelling_trie(terms: list[str], stems: list[str] | None = None) -> dict:
    """Nodes by character; a term is kept at its last node under ``""``, a stem under ``None``."""
    root: dict = {}
    for end, spellings in (("", terms), (None, stems or [])):
        for spelling in spellings:
            node = root
            for character in spelling:
                node = node.setdefault(character, {})
            node[end] = spelling
    return root


def one_edit_away(word: str, trie: dict) -> str | None:
    """A term of ``trie`` that one inserted, dropped or changed character, or two swapped ones, turn into ``word``,
    or a stem that they turn into the beginning of ``word``.

    The states of the automaton are places in ``word`` with the number of edits so far.
    """
    def rest(node: dict, at: int) -> str | None:
        for character in word[at:]:
            if None in node:
                return node[None]
            node = node.get(character)
            if node is None:
                return None
        return node.get("") or node.get(None)

    node = trie
    for at in range(len(word) + 1):
        found = rest(node, at + 1) if at < len(word) else None  # a character too many
        for character, below in node.items():
            if found:
                break
            if character:
                found = rest(below, at)  # a character is missing
                if not found and at < len(word) and character != word[at]:
                    found = rest(below, at + 1)  # another character
                    if not found and at + 1 < len(word) and word[at + 1] == character and word[at] in below:
                        found = rest(below[word[at]], at + 2)  # swapped
        if found and found != word:
            return found
        if at == len(word) or word[at] not in node:
            return None
        node = node[word[at]]
    return None


class Lexicon:
    """Weights of words: terms, words that begin with a stem, and misspelled terms."""

    def __init__(self, words: dict[str, float], stems: dict[str, float], ordinary: frozenset[str] = frozenset()):
        self.words, self.stems, self.ordinary = words, stems, ordinary
        long_words, long_stems = ([term for term in terms if len(term) >= MISSPELLED_LENGTH] for terms in (words, stems))
        self.trie = spelling_trie(long_words, long_stems)
        # One edit leaves the first two characters of a term as they are, or else the fourth and fifth, moved by one place at most.
        self.heads = {term[:2] for term in long_words + long_stems}
        self.middles = {term[3:5] for term in long_words + long_stems}
        self.lengths = sorted({len(stem) for stem in stems})
        self.weight = lru_cache(100_000)(self._weight)

    def misspelled(self, word: str) -> tuple[str, str] | None:
        """The term or stem that ``word`` misspells, and how: the whole word, or as much of it as the stem is long."""
        if len(word) >= MISSPELLED_LENGTH - 1 and (
                word[:2] in self.heads or any(word[at:at + 2] in self.middles for at in (2, 3, 4))):
            term = one_edit_away(word, self.trie)
            return (term, word[:len(term)] if term in self.stems else word) if term else None
        return None

    def spelled(self, word: str) -> float:
        """The weight of a word as it is spelled. All words with a stem weigh the same."""
        for length in self.lengths:
            if word[:length] in self.stems:
                return self.stems[word[:length]]
        return self.words.get(word, 0.0)

    def _weight(self, word: str) -> float:
        weight = self.spelled(word)
        if weight or word in self.ordinary:
            return weight
        term, spelling = self.misspelled(word) or ("", word)
        return 0.0 if spelling in self.ordinary else MISSPELLED * self.spelled(term)

    def total(self, text: str | None) -> float:
        """Sum of the weights of all terms in ``text``, reduced where they are quoted."""
        text = (text or "").lower()
        terms = {word for word in set(WORD.findall(text)) if self.weight(word)}
        total = 0.0
        for match in WORD.finditer(text) if terms else ():
            if match[0] in terms:
                before, after = text[max(0, match.start() - WINDOW):match.start()], text[match.end():match.end() + WINDOW]
                total += self.weight(match[0]) * (QUOTED if quoted(before, after) else 1)
        return total


def quoted(before: str, after: str) -> bool:
    """Whether a quotation begins in ``before`` and ends in ``after``."""
    opened = list(OPENING.finditer(before))
    if not opened or not CLOSING.search(after):
        return False
    mark, inside = opened[-1][0], before[opened[-1].end():]
    return not CLOSING.search(inside) and (mark != '"' or before.count('"') % 2 == 1)


def word_counts(sample: DataFrame) -> DataFrame:
    """``word, contexts, toxic, clean``: different words before it in toxic documents, and documents that have it."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            contexts, documents = set(), (Counter(), Counter())
            for text, label in zip(batch["text"], batch["label"]):
                words = WORD.findall((text or "").lower())
                documents[label].update(set(words))
                if label:
                    contexts.update(zip(words, ["", *words]))
            yield pd.DataFrame([(word, before, 0, 0) for word, before in contexts]
                               + [(word, None, n, 0) for word, n in documents[1].items()]
                               + [(word, None, 0, n) for word, n in documents[0].items()],
                               columns=["word", "before", "toxic", "clean"])

    counted = sample.mapInPandas(count, "word string, before string, toxic long, clean long")
    return counted.groupBy("word", "before").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).groupBy("word").agg(
        F.count("before").alias("contexts"), F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def learn_lexicon(sample: DataFrame) -> Lexicon:
    """The lexicon of a labelled ``sample`` (``text``, ``label``), whose size bounds it."""
    documents = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = documents.get(1, 0), documents.get(0, 0)
    counts = stored(word_counts(sample), "words")
    # Each count is taken one standard error to its disadvantage, so rare words need clearer evidence.
    weight = F.log((F.col("toxic") - F.sqrt("toxic") + 0.1) / (toxic + 1)) - F.log((F.col("clean") + F.sqrt("clean") + 1) / (clean + 1))
    frequent = (F.col("contexts") >= max(LEAST_CONTEXTS, LEAST_CONTEXT_SHARE * toxic)) & (weight >= LEAST_WEIGHT)

    def chosen(table: DataFrame, key: str) -> dict[str, tuple[int, float]]:
        rows = table.where(frequent).select(key, "contexts", weight.alias("weight")).orderBy(F.desc("contexts"), key)
        return {r[0]: (r[1], r[2]) for r in rows.collect()}

    beginnings = counts.select(F.explode(F.array(*[F.when(F.length("word") >= n, F.substring("word", 1, n)) for n in STEM_LENGTHS])).alias(
        "stem"), "contexts", "toxic", "clean").where("stem is not null").groupBy("stem").agg(
        F.sum("contexts").alias("contexts"), F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.sum(F.signum("toxic")).alias("words"))
    stems = chosen(beginnings.where(F.col("words") >= STEM_WORDS), "stem")
    # Of a stem and its longer forms, the longest that still has nearly all contexts says most.
    kept = {}
    for stem in sorted(stems, key=len):
        if any(stem.startswith(shorter) for shorter in kept):
            continue
        longer = [s for s in stems if s.startswith(stem) and stems[s][0] >= 0.95 * stems[stem][0]]
        kept[max(longer, key=len)] = stems[stem][1]
    words = {word: w for word, (_, w) in chosen(counts, "word").items()}

    def near_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = Lexicon(words, kept)
        for batch in batches:
            found = [matcher.misspelled(word) for word in batch["word"] if not matcher.spelled(word)]
            yield pd.DataFrame({"word": [x[1] for x in found if x]}, dtype=object)

    ordinary = counts.where("clean > 0").select("word").mapInPandas(near_terms, "word string").distinct()
    return Lexicon(words, kept, frozenset(r["word"] for r in ordinary.collect()))


def toxicity_scores(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``documents`` with ``toxicity`` (0 to 1), learned from ``labels`` (``doc_id``, ``toxic``).

    All rows and columns stay. NULL and empty texts have no terms and get the lowest score, as do
    all texts where there are no labels to learn from.
    """
    sample = stored(labelled_sample(documents, labels, "toxic", sample_rows), "toxicity-sample")
    learned = learn_lexicon(sample)
    words, stems, ordinary = learned.words, learned.stems, learned.ordinary

    def totals(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = Lexicon(words, stems, ordinary)
        for series in texts:
            yield series.map(lambda text: math.log1p(lexicon.total(text))).astype("float64")

    total = F.pandas_udf(totals, "double")
    rows = np.array([tuple(r) for r in sample.select(total("text"), "label").collect()], np.float64).reshape(-1, 2)
    intercept, slope = (float(w) for w in logistic_fit(rows[:, :1], rows[:, 1])) if len(set(rows[:, 1])) == 2 else (-9.0, 0.0)
    return documents.select(*[c for c in documents.columns if c != "toxicity"],
                            (1 / (1 + F.exp(-(intercept + slope * total("text"))))).alias("toxicity"))


def score_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for all documents."""
    scored = toxicity_scores(read_table(spark, tables, "documents").select("doc_id", "text"), read_table(spark, tables, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
