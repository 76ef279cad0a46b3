"""Aligned tokens against comparing all pairs of tokens. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerline.llm import alignment
from ledgerline.llm.common import read_table
from ledgerline.llm.tokens import byte_characters

TEXTS = [None, "", " ", "  two  blanks ", "a\n b\n\n  c \t d", "<|endoftext|> <s>x</s>", "tokenization of unbelievable words, isn't it?", "▁x y",
         "日本語 😀👍🏽 ﬁ é́", "a\0b \x1c c", "\xa0x   y　 z", "x" * 3000, "word " * 5000, "same again", "same again", "123 4567 ½"]


def random_texts(count):
    rng = random.Random(3)
    return ["".join(rng.choice("  \n.,'aeinrstABé1日\xa0") for _ in range(rng.randint(1, 60))) for _ in range(count)]


def expected_rows(texts):
    """``(n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)`` of each text."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    bytes_of = {c: b for b, c in enumerate(byte_characters())}
    counts, aligned = Counter(), []
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        spelled = [[bytes(map(bytes_of.get, first.id_to_token(k))) for k in a],
                   [bytes([int(p[3:5], 16)]) if second.is_byte(k) else p.replace("▁", " ").encode() for k in b for p in [second.id_to_piece(k)]]]
        if not text or any(b"".join(parts) != f" {text}".encode() for parts in spelled):
            aligned.append(None)
            continue
        ends = [[sum(map(len, parts[:k + 1])) for k in range(len(parts))] if len(parts) < 200 else None for parts in spelled]
        for side, parts in enumerate(spelled):
            if ends[side] is None:
                total, ends[side] = 0, []
                for part in parts:
                    total += len(part)
                    ends[side].append(total)
        both = sorted(set(ends[0]) & set(ends[1]))
        groups, links, at = [], [], [0, 0]
        for end in both:
            upto = [ends[0].index(end, at[0]) + 1, ends[1].index(end, at[1]) + 1]
            groups.append(",".join(map(str, a[at[0]:upto[0]])) + "|" + ",".join(map(str, b[at[1]:upto[1]])))
            for i in range(at[0], upto[0]):
                for j in range(at[1], upto[1]):
                    if min(ends[0][i], ends[1][j]) > max(ends[0][i] - len(spelled[0][i]), ends[1][j] - len(spelled[1][j])):
                        links.append((a[i], b[j]))
            at = upto
        counts.update(links)
        aligned.append((len(a), len(b), len(groups), links, ";".join(groups)))
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [(0, 0, 0, 0, 0, 0, "") if row is None else
            (*row[:3], len(row[3]), sum(counts[x] == highest[x[1]] for x in row[3]), sum(counts[x] for x in row[3]),
             hashlib.sha256(row[4].encode()).hexdigest()) for row in aligned]


def test_common_ends_are_those_of_both():
    rng = random.Random(1)
    for _ in range(300):
        a, b = (sorted({*rng.sample(range(1, 60), rng.randint(0, 50)), 60}) for _ in range(2))
        assert [(a[i - 1], b[j - 1]) for i, j in zip(*alignment.common_ends(a, b))] == [(x, x) for x in a if x in b]
    same = list(range(1, 1000))
    assert [side.tolist() for side in alignment.common_ends(same, same)] == [same, same]


@pytest.mark.parametrize("chunk", [alignment.CHUNK_BYTES, 100])
def test_aligned_documents(spark, scratch_dir, monkeypatch, chunk):
    monkeypatch.setattr(alignment, "CHUNK_BYTES", chunk)
    texts = TEXTS + random_texts(300)
    spark.createDataFrame([(k, text, "x", 1) for k, text in enumerate(texts)], "doc_id long, text string, chunk string, n_a int").repartition(3).write.parquet(
        f"{scratch_dir}/documents.parquet")
    rows = {r["doc_id"]: tuple(r)[1:] for r in alignment.align_documents(spark, scratch_dir).collect()}
    assert rows == dict(enumerate(expected_rows(texts)))


def test_aligning_the_documents_table(spark, sf001):
    documents = [(r["doc_id"], r["text"]) for r in read_table(spark, sf001, "documents").collect()]
    rows = {r["doc_id"]: tuple(r)[1:] for r in alignment.align_documents(spark, sf001).collect()}
    assert rows == dict(zip([k for k, _ in documents], expected_rows([text for _, text in documents])))


def test_missing_ids_and_empty_tables(spark, scratch_dir):
    large = (1 << 60) + 1
    spark.createDataFrame([(None, "a b"), (large, "c")], "doc_id long, text string").coalesce(1).write.parquet(f"{scratch_dir}/a/documents.parquet")
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch_dir}/b/documents.parquet")
    assert {r["doc_id"] for r in alignment.align_documents(spark, f"{scratch_dir}/a").collect()} == {None, large}
    assert alignment.align_documents(spark, f"{scratch_dir}/b").count() == 0
