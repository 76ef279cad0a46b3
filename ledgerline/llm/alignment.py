"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

Both tokenizers cut the same bytes, so a token is given by where it ends. Where tokens of both end at the
same byte, a group of tokens ends. Most groups are one token on either side, and in such a stretch the two
lists of ends are equal after a constant shift of the index. The search therefore compares slices of growing
length at the current shift and jumps over equal ones; a group with several tokens is
walked through, which changes the shift.

Neither tokenizer joins a character with a blank after it, so a text is aligned piece by piece, from blank
to blank, and each distinct piece only once.

Tokens of the two that overlap are linked. How often each pair of ids is linked in all documents tells which
tokens correspond, e.g. to carry embeddings over from one vocabulary to the other. Every chunk of
documents gets the counts of the pairs it holds by a join, so no table of all pairs has to fit anywhere.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.bpe import OffsetTable
from ledgerline.llm.common import id_text, kept_in_worker, read_table, stored, tokenizer_file, with_number
from ledgerline.llm.grams import batches_of
from ledgerline.llm.tokens import ENTRY_BYTES, LONGEST_KEPT, ByteMerges

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Bytes of text in a chunk of documents.
CHUNK_BYTES = 4_000_000
#: Before every blank that follows another character.
CUT = re.compile(r"(?<=\S)(?= )")
#: A linked pair of ids is one number: the first id times this, plus the second.
PAIR = 1 << 15


def common_ends(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of ``a`` and of ``b`` there are up to every place where both end; they end at the same place."""
    runs = []  # (tokens of a, tokens of b, groups) up to the first end of a run, and how many ends it has
    i = j = 0
    while i < len(a):
        start, width = i, 1
        while a[i:i + width] == b[j:j + width] and i + width <= len(a):  # the stretch goes on: probe twice as far
            i, j, width = i + width, j + width, 2 * width
        while width > 1:  # it ends within the last probe
            width //= 2
            if a[i:i + width] == b[j:j + width] and i + width <= len(a):
                i, j = i + width, j + width
        if i > start:
            runs.append((start + 1, j - i + start + 1, i - start))
        if i < len(a):  # a group of several tokens
            end_a, end_b = a[i], b[j]
            while end_a != end_b:
                if end_a < end_b:
                    i += 1
                    end_a = a[i]
                else:
                    j += 1
                    end_b = b[j]
            i, j = i + 1, j + 1
            runs.append((i, j, 1))
    first_a, first_b, groups = np.array(runs, np.int64).reshape(-1, 3).T
    within = np.arange(groups.sum()) - np.repeat(np.cumsum(groups) - groups, groups)
    return np.repeat(first_a, groups) + within, np.repeat(first_b, groups) + within


class TokenAligner:
    """Aligns the tokens of a byte-level and a sentencepiece tokenizer. ``content`` holds both files."""

    def __init__(self, content: str, remembered_bytes: int = 140_000_000):
        import sentencepiece

        merges, model = content.split("\0", 1)
        self.merges = ByteMerges(json.loads(merges))
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model.encode("latin-1"))
        spellings = [self.pieces.id_to_piece(k) for k in range(self.pieces.get_piece_size())]
        self.texts = OffsetTable([bytes([int(s[3:5], 16)]) if self.pieces.is_byte(k) else s.replace("▁", " ").encode()
                                  for k, s in enumerate(spellings)])
        # Each id with the sign after it: in a group, and at the end of its first and of its second half.
        self.written = OffsetTable([b"%d%c" % (k, sign) for signs, ids in ((b",|", len(self.merges.lengths)), (b",;", len(spellings)))
                                    for k in range(ids) for sign in signs])
        self.known: dict[str, tuple | None] = {}
        self.size, self.remembered_bytes = 0, remembered_bytes

    def align(self, text: str | None) -> tuple[int, int, int, str, np.ndarray] | None:
        """``(tokens of the first, of the second, groups, the groups as text, linked pairs)``.

        A blank is put before the text. None for texts that one of the tokenizers does not keep byte by byte.
        """
        if not text:
            return None
        pieces, known = CUT.split(" " + text), self.known
        new = {piece for piece in pieces if piece not in known}
        if new:
            self._learn(new)
        parts = list(map(known.__getitem__, pieces))
        for piece in new:
            if len(piece) > LONGEST_KEPT:
                del known[piece]
        self.size += (ENTRY_BYTES + 150) * len(new)
        if self.size > self.remembered_bytes:
            known.clear()
            self.size = 0
        if None in parts:
            return None
        texts, pairs, first = zip(*parts)
        written, first = b"".join(texts), sum(first)
        groups = written.count(b"|")
        return first, written.count(b",") + 2 * groups - first, groups, written[:-1].decode(), np.frombuffer(b"".join(pairs), np.uint32)

    def _learn(self, new: set[str]) -> None:
        """Align new pieces: in one text, as far as their boundaries hold there too."""
        joined = [piece for piece in new if not piece[-1].isspace() and "▁" not in piece]
        if not joined or not self._align(joined):
            joined = []
        for piece in new.difference(joined):
            if not self._align([piece]):
                self.known[piece] = None

    def _align(self, pieces: list[str]) -> bool:
        text = "".join(pieces)
        first = np.array(self.merges.encoding.encode_ordinary(text))
        # The tokenizer puts the blank before it again, except before nothing.
        second = np.array(self.pieces.encode(text[1:]) or [self.pieces.piece_to_id("▁")])
        ends = [np.cumsum(lengths[ids]) for lengths, ids in ((self.merges.lengths, first), (self.texts.lengths, second))]
        if ends[0][-1] != ends[1][-1] or self.texts.join(second) != text.encode():
            return False
        stops = common_ends(ends[0].tolist(), ends[1].tolist())
        # Between two neighbouring ends of either side lies the overlap of one pair of tokens.
        places = np.sort(np.concatenate([ends[0], np.delete(ends[1], stops[1] - 1)]))
        pairs = (first[np.searchsorted(ends[0], places)] * PAIR + second[np.searchsorted(ends[1], places)]).astype(np.uint32).tobytes()
        # The groups as text: of each group first the tokens of one side, then those of the other.
        sizes = [np.diff(stop, prepend=0) for stop in stops]
        order = np.empty(len(first) + len(second), np.int64)
        for side, (ids, before) in enumerate(((2 * first, stops[1] - sizes[1]), (2 * second + 2 * len(self.merges.lengths), stops[0]))):
            ids[stops[side] - 1] += 1
            order[np.arange(len(ids)) + np.repeat(before, sizes[side])] = ids
        written = self.written.join(order)
        cuts = np.cumsum([len(piece.encode()) for piece in pieces])
        links = (4 * np.searchsorted(places, cuts, "right")).tolist()
        tokens = [np.searchsorted(end, cuts, "right") for end in ends]
        letters = np.cumsum(self.written.lengths[order])[tokens[0] + tokens[1] - 1].tolist()
        counts = np.diff(tokens[0], prepend=0).tolist()
        link = letter = 0
        for piece, count, to_link, to_letter in zip(pieces, counts, links, letters):
            self.known[piece] = written[letter:to_letter], pairs[link:to_link], count
            link, letter = to_link, to_letter
        return True


def aligned_tokens(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the tokens of every whole text.

    Returns ``doc_id, chunk, n_a, n_b, n_groups, n_links, groups`` (``a1,a2|b1;a3|b2``: ids of both tokenizers, group by
    group) and the distinct linked pairs with how often each occurs, as bytes. Special tokens written out in a text are
    plain text. NULL and empty texts, and those that a tokenizer does not keep byte by byte, have no
    tokens. Repeated rows stay; an empty table gives no rows; other columns are ignored.
    """
    content = tokenizer_file(BYTE_TOKENIZER, tokenizer_dir) + "\0"
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_TOKENIZER), "rb") as file:
        content += file.read().decode("latin-1")
    columns = ["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner, chunk = kept_in_worker(TokenAligner, content), TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch["text"].tolist()
            for part in batches_of([text or "" for text in texts], CHUNK_BYTES):
                rows = []
                for text in texts[part]:
                    found = aligner.align(text)
                    pairs, times = np.unique(found[4] if found else np.empty(0, np.uint32), return_counts=True)
                    rows.append((*(found or (0, 0, 0, ""))[:3], int(times.sum()), found[3] if found else "",
                                 pairs.tobytes(), times.astype(np.uint32).tobytes()))
                out = pd.DataFrame(rows, columns=columns)
                out.insert(0, "doc_id", batch["doc_id"].iloc[part].array)
                out.insert(1, "chunk", chunk)
                chunk += 1
                yield out

    return with_number(documents.select(id_text("doc_id"), "text").mapInPandas(
        align, "doc_id string, chunk long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, times binary"), "doc_id")


def pairs_by_chunk(aligned: DataFrame) -> DataFrame:
    """``chunk, pair, links``: how often the documents of a chunk link a pair of ids."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk, rows in batch.groupby("chunk"):
                pairs, place = np.unique(np.frombuffer(b"".join(rows["pairs"]), np.uint32), return_inverse=True)
                links = np.bincount(place, np.frombuffer(b"".join(rows["times"]), np.uint32), len(pairs))
                yield pd.DataFrame({"chunk": chunk, "pair": pairs.astype(np.int64), "links": links.astype(np.int64)})

    return aligned.select("chunk", "pairs", "times").mapInPandas(count, "chunk long, pair long, links long")


def pair_counts(by_chunk: DataFrame) -> DataFrame:
    """``pair, a, b, links, best``: how often two ids are linked, and whether ``b`` has no id that it is linked with more often."""
    counts = stored(by_chunk.groupBy("pair").agg(F.sum("links").alias("links")).select(
        "pair", F.expr(f"pair div {PAIR}").cast("int").alias("a"), (F.col("pair") % PAIR).cast("int").alias("b"), "links"), "pair-counts")
    highest = counts.groupBy("b").agg(F.max("links").alias("highest"))
    return counts.join(highest, "b").select("pair", "a", "b", "links", (F.col("links") == F.col("highest")).alias("best"))


def with_pair_counts(aligned: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``aligned``, a stored table, with ``n_best`` and ``count_sum`` over the links of each document.

    ``n_best`` counts the links whose pair is the most frequent one of its second id, ``count_sum`` adds up how
    often each link's pair is linked in all documents.
    """
    by_chunk = pairs_by_chunk(aligned)
    asked = by_chunk.select("chunk", "pair").join(pair_counts(by_chunk).select("pair", "links", "best"), "pair")

    def look_up(documents: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        counts = counts.drop_duplicates("pair").sort_values("pair")
        known, links, best = counts["pair"].to_numpy(), counts["links"].to_numpy(), counts["best"].to_numpy()
        totals = []
        for pairs, times in zip(documents.pop("pairs"), documents.pop("times")):
            at, times = np.searchsorted(known, np.frombuffer(pairs, np.uint32)), np.frombuffer(times, np.uint32).astype(np.int64)
            totals.append((int(times @ best[at]), int(times @ links[at])) if len(at) else (0, 0))
        return documents[columns].assign(n_best=[n for n, _ in totals], count_sum=[n for _, n in totals])

    kinds = ["string" if name == "doc_id" else aligned.schema[name].dataType.simpleString() for name in columns]
    schema = ", ".join(f"{name} {kind}" for name, kind in zip(columns, kinds))
    rows = aligned.select("chunk", "pairs", "times", *[id_text(name) if name == "doc_id" else name for name in columns])
    return with_number(rows.groupBy("chunk").cogroup(asked.groupBy("chunk")).applyInPandas(
        look_up, f"{schema}, n_best long, count_sum long"), "doc_id")


def align_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts, groups and links of all documents; ``groups_sha256`` is the digest of the groups' text."""
    aligned = aligned_tokens(read_table(spark, tables, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    rows = stored(aligned.select("*", digest).drop("groups"), "aligned")
    return with_pair_counts(rows, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
