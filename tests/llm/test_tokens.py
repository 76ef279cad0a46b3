"""Encoding, packing and token files against the tokenizers library and plain Python. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerline.llm import bpe, packing, token_files
from ledgerline.llm.common import read_table, tokenizer_file
from ledgerline.llm.tokens import PieceEncoder

ODD_TEXTS = [
    None, "", " ", "a  b\n\n c ", "<|endoftext|>Hi <|startoftext|> ok<|endoftext|>", "ΟΔΟΣ Σίσυφος it's DON'T 123 ½ ² İ",
    "éa  x\x1cz!\x1c?\x85q", "😀👍🏽 日本語 ﬁ", "a\0b\0 \0", "</w> foo</w> x<", "'s's'T'LL", "word " * 9000, "word " * 9000,
]
DOCUMENTS = "doc_id long, text string, length string, rank string"


def odd_documents(spark, texts=ODD_TEXTS):
    return spark.createDataFrame([(7 * k % 101, text, "x", None) for k, text in enumerate(texts)], DOCUMENTS)


def random_texts(count, seed=8):
    """Made-up texts from many scripts, with signs and blanks between the letters."""
    rng = random.Random(seed)
    ranges = [(0x20, 0x7F), (0xA0, 0x250), (0x300, 0x370), (0x370, 0x530), (0x590, 0x700), (0x900, 0xE00), (0x1E00, 0x2100),
              (0x3040, 0x3100), (0x4E00, 0x4F00), (0xAC00, 0xAD00), (0xFB00, 0xFB50), (0x1F600, 0x1F640)]
    signs = " .,İ'\n\u0307-1"
    return ["".join(rng.choice(signs) if rng.random() < 0.4 else chr(rng.randrange(*rng.choice(ranges)))
                    for _ in range(rng.randint(1, 40))) for _ in range(count)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_of_many_scripts_encode_like_whole_texts(name):
    content = tokenizer_file(name)
    library, pieces = Tokenizer.from_str(content), PieceEncoder(content)
    texts = ["ANKARA GELDİ. EVET", "İ, İ.", "\u0958. \ufb2a, x", *random_texts(20_000)]
    wrong = [t for t in texts if np.frombuffer(pieces.encode(t), "<u4").tolist() != library.encode(t, add_special_tokens=False).ids]
    assert not wrong


def test_latin_words_are_merged_without_the_tokenizers_library():
    """The library takes several times as long for a new word."""
    content = tokenizer_file("word_bpe_49k.json")
    library, pieces = Tokenizer.from_str(content), PieceEncoder(content)
    pieces.tokenizer = None
    for text in ["It's 1,234 OLD  words;\r\n we'LL re-read </w> them\x1c!", "Été à Mâcon", " ÀÖØÞß ÿ ", "zzyzxq\t'sß"]:
        assert np.frombuffer(pieces.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_dictionary_of_pieces_stays_within_its_bytes():
    encoder = PieceEncoder(tokenizer_file("byte_bpe_50k.json"), remembered_bytes=200_000)
    for k in range(60):
        encoder.encode("0123456789abcdef" * 5000 + " " + " ".join(f"w{k}x{j}" for j in range(100)))
        assert encoder.size <= 200_000 and all(len(piece) <= 64 for piece in encoder.known)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_encode_like_whole_texts(name):
    content = tokenizer_file(name)
    library, pieces = Tokenizer.from_str(content), PieceEncoder(content, remembered_bytes=700)
    for text in ODD_TEXTS:
        assert np.frombuffer(pieces.encode(text), "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_backtracking_encoder_gives_exact_merges(spark):
    library = Tokenizer.from_str(tokenizer_file(bpe.TOKENIZER))
    rows = bpe.encoded_documents(odd_documents(spark), tokenizer_file(bpe.TOKENIZER)).collect()
    assert len(rows) == len(ODD_TEXTS)
    found = {r["doc_id"]: r for r in rows}
    for k, text in enumerate(ODD_TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        row = found[7 * k % 101]
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_encoder_steps_back_when_the_longest_token_leads_nowhere():
    content = ('{"model": {"end_of_word_suffix": null, "vocab": {"a": 0, "b": 1, "c": 2, "bc": 3, "ab": 4},'
               ' "merges": [["b", "c"], ["a", "b"]]}, "added_tokens": [{"content": "<s>", "id": 5}],'
               ' "pre_tokenizer": {"pretokenizers": [{"pattern": {"Regex": "\\\\w+"}}]}}')
    encoder = bpe.BacktrackingEncoder(content)
    assert encoder.encode("abc ab<s>").tolist() == [0, 3, 4, 5]
    assert encoder.decode(np.array([0, 3, 4])) == "a bc ab"


def test_plan_uses_exact_complements_and_every_piece():
    counts = {9: 2, 1: 1, 6: 1, 3: 1, 4: 1, 5: 4, 2: 1, 8: 1}
    plan = packing.packing_plan(counts, 10)
    used = Counter()
    for lengths, times in plan:
        assert sum(lengths) <= 10
        used.update({k: n * times for k, n in Counter(lengths).items()})
    assert used == Counter(counts)
    assert sum(times for _, times in plan) == -(-sum(k * n for k, n in counts.items()) // 10)


def test_plan_is_near_the_lower_bound():
    rng = np.random.default_rng(3)
    counts = Counter(np.minimum(2048, rng.lognormal(6, 1, 4000).astype(int) + 1).tolist())
    sequences = sum(times for _, times in packing.packing_plan(counts, 2048))
    assert sequences <= 1.01 * sum(k * n for k, n in counts.items()) / 2048 + 1


def check_packing(rows, texts):
    library = Tokenizer.from_str(tokenizer_file(packing.TOKENIZER))
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        documents[r["doc_id"]].append(r)
    for parts in sequences.values():
        ends = [0, *np.cumsum([length for _, length in sorted(parts)]).tolist()]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 2048
    for doc_id, text in texts.items():
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        parts = sorted(documents.pop(doc_id), key=lambda r: r["piece"])
        assert [r["piece"] for r in parts] == list(range(len(parts)))
        assert [r["start"] for r in parts] == [0, *np.cumsum([r["length"] for r in parts]).tolist()][:-1]
        assert all(r["length"] == 2048 for r in parts[1:]) and sum(r["length"] for r in parts) == len(ids)
        assert [r["ids_crc32"] for r in parts] == [zlib.crc32(ids[r["start"]:r["start"] + r["length"]]) for r in parts]
    assert not documents


def test_packed_documents(spark):
    rows = packing.packed_documents(odd_documents(spark)).collect()
    check_packing(rows, {7 * k % 101: text for k, text in enumerate(ODD_TEXTS)})


def test_packing_the_documents_table(spark, sf001):
    documents = {r["doc_id"]: r["text"] for r in read_table(spark, sf001, "documents").collect()}
    check_packing(packing.pack_documents(spark, sf001).collect(), documents)


def test_a_length_that_many_pieces_share(spark):
    pieces = spark.range(9000).selectExpr("id as doc_id", "0 as piece", "cast(1000 as long) as length")
    rows = packing.pack(pieces).collect()
    assert Counter(Counter(r["sequence_id"] for r in rows).values()) == {2: 4500}


def test_token_files_read_back(spark, scratch_dir):
    library, content = Tokenizer.from_str(tokenizer_file(token_files.TOKENIZER)), tokenizer_file(token_files.TOKENIZER)
    documents = odd_documents(spark).union(odd_documents(spark, ["again"]))
    manifest = token_files.write_token_files(documents, f"file://{scratch_dir}/files", content, sequence_tokens=16)
    rows = sorted(token_files.read_token_files(manifest).collect(), key=lambda r: r["start"])
    expected = sorted([(7 * k % 101, text or "") for k, text in enumerate(ODD_TEXTS)] + [(0, "again")])
    start = 0
    for row, (doc_id, text) in zip(rows, expected, strict=True):
        ids = library.encode(text, add_special_tokens=False).ids + [2]
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)


def test_large_ids_next_to_missing_ones(spark, scratch_dir):
    ids, content = [None, (1 << 60) + 1, (1 << 53) + 1], tokenizer_file(token_files.TOKENIZER)
    documents = spark.createDataFrame([(k, "some text") for k in ids], "doc_id long, text string").coalesce(1)
    manifest = token_files.write_token_files(documents, f"{scratch_dir}/files", content)
    for found in (bpe.encoded_documents(documents, content), packing.packed_documents(documents), token_files.read_token_files(manifest)):
        assert {r["doc_id"] for r in found.collect()} == set(ids)


def test_single_sequences_are_slices_of_the_file(spark, scratch_dir):
    content = tokenizer_file(token_files.TOKENIZER)
    texts = ["one two three " * 9000, "four", "", "five six " * 400]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    paths = [r["path"] for r in token_files.write_token_files(documents, scratch_dir, content, sequence_tokens=16).orderBy("first").collect()]
    library, stream, found = Tokenizer.from_str(content), [], []
    for text in texts:
        stream += library.encode(text, add_special_tokens=False).ids + [2]
    for file in map(token_files.TokenFile, paths):
        for k in (len(file) - 1, 0, len(file) // 2):
            ids, mask = file[k]
            assert len(ids) == len(mask) == 16 and not ids.flags.owndata
        with pytest.raises(IndexError):
            file[len(file)]
        found += [int(x) for k in range(len(file)) for ids, mask in [file[k]] for x in ids[mask]]
    assert found == stream


def test_token_files_of_the_documents_table(spark, sf001):
    library, start = Tokenizer.from_str(tokenizer_file(token_files.TOKENIZER)), 0
    documents = sorted((r["doc_id"], r["text"]) for r in read_table(spark, sf001, "documents").collect())
    rows = sorted(token_files.token_stream(spark, sf001).collect(), key=lambda r: r["start"])
    for row, (doc_id, text) in zip(rows, documents, strict=True):
        ids = library.encode(text, add_special_tokens=False).ids + [2]
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)


def test_empty_tables(spark, scratch_dir):
    empty = odd_documents(spark).limit(0)
    assert packing.packed_documents(empty).count() == 0
    assert bpe.encoded_documents(empty, tokenizer_file(bpe.TOKENIZER)).count() == 0
    manifest = token_files.write_token_files(empty, scratch_dir, tokenizer_file(token_files.TOKENIZER))
    assert token_files.read_token_files(manifest).count() == 0
