"""Byte-pair encoding by backtracking over longest matches, and decoding by an offset table.

Byte-pair merges are usually applied one by one, in the order they were learned. The
same result can be found from left to right: a sequence of tokens is the encoding
of a word exactly when each token stands next to one it is compatible with, that is,
when merging the two together again gives the same two tokens. So the encoder

1. finds the vocabulary's tokens in the word with an Aho-Corasick automaton,
2. takes the longest token at each place that is compatible with the one before,
3. steps back where no token fits, never trying a place twice.

Whether two tokens are compatible is worked out once and kept in a table.

Texts are normalized and split into words as the tokenizer file says: NFC, white space
to blanks, lower case, then runs of letters, single digits and runs of signs; the last
character of a word carries the file's end-of-word suffix.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.common import id_text, kept_in_worker, read_table, tokenizer_file, with_number
from ledgerline.llm.tokens import byte_characters

TOKENIZER = "word_bpe_49k.json"
WORDS_REMEMBERED = 400_000


def lower_case(text: str) -> str:
    """Lower case character by character; Python alone treats a sigma at the end of a word differently."""
    return "".join(map(str.lower, text)) if "Σ" in text else text.lower()


class OffsetTable:
    """Strings end to end in one buffer; joins the strings of an id sequence with array operations."""

    def __init__(self, strings: list[bytes]):
        self.buffer = np.frombuffer(b"".join(strings), np.uint8)
        self.lengths = np.array([len(s) for s in strings])
        self.offsets = np.cumsum(self.lengths) - self.lengths

    def join(self, ids: np.ndarray) -> bytes:
        starts = self.offsets[ids]
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        if not len(ids):
            return b""
        return self.buffer[np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)].tobytes()


class BacktrackingEncoder:
    """Encodes and decodes texts as the given ``tokenizers`` file does, without added special tokens."""

    def __init__(self, tokenizer_json: str):
        import ahocorasick
        import regex

        file = json.loads(tokenizer_json)
        model = file["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.vocabulary: dict[str, int] = model["vocab"]
        self.priority = {tuple(pair): k for k, pair in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.splits_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.words = regex.compile(file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.as_bytes = dict(enumerate(byte_characters()))
        self.automaton = ahocorasick.Automaton()
        for token, k in self.vocabulary.items():
            # The end of a word is one more character, so that it can be matched like any other.
            self.automaton.add_word(self._marked(token), (len(self._marked(token)), token, k))
        self.automaton.make_automaton()
        self.compatible: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}
        tokens = sorted([*self.vocabulary.items(), *self.special.items()], key=lambda item: item[1])
        self.texts = OffsetTable([token.encode() + b" " for token, _ in tokens])
        self.numbers = OffsetTable([b"%d " % k for _, k in tokens])

    def _marked(self, token: str) -> str:
        return token.removesuffix(self.suffix) + "\0" if self.suffix and token.endswith(self.suffix) and token != self.suffix else token

    def _merged(self, symbols: list[str]) -> list[str]:
        """Plain byte-pair merging, best pair first; used on two tokens to see whether they stay apart."""
        while len(symbols) > 1:
            best, at = min((self.priority.get(pair, len(self.priority)), k) for k, pair in enumerate(zip(symbols, symbols[1:])))
            if best == len(self.priority):
                break
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def _symbols(self, token: str) -> list[str]:
        body = token.removesuffix(self.suffix) if self.suffix and token != self.suffix else token
        symbols = list(body)
        if body != token:
            symbols[-1] += self.suffix
        return symbols

    def _fit(self, left: str, right: str) -> bool:
        known = self.compatible.get((left, right))
        if known is None:
            known = self._merged(self._symbols(left) + self._symbols(right)) == [left, right]
            self.compatible[left, right] = known
        return known

    def encode_word(self, word: str) -> np.ndarray:
        """Ids of one word."""
        marked = word.encode().decode("latin-1").translate(self.as_bytes) + ("\0" if self.suffix else "")
        n = len(marked)
        starting: list[list[tuple[int, str, int]]] = [[] for _ in range(n)]
        for end, match in self.automaton.iter(marked):
            starting[end + 1 - match[0]].append(match)
        for matches in starting:
            matches.sort(reverse=True)
        path: list[tuple[int, str, int]] = []
        tried = [0] * (n + 1)  # how many of the tokens that start at a place have been tried
        dead = [False] * (n + 1)
        at = 0
        while at < n:
            for k in range(tried[at], len(starting[at])):
                match = starting[at][k]
                if not dead[at + match[0]] and (not path or self._fit(path[-1][1], match[1])):
                    tried[at] = k + 1
                    path.append(match)
                    at += match[0]
                    tried[at] = 0
                    break
            else:
                if not path:
                    raise ValueError(f"no encoding for {word!r}")
                dead[at] = True
                at -= path.pop()[0]
        return np.array([k for _, _, k in path], np.uint32)

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; special tokens written out in it count as such."""
        parts: list[np.ndarray] = []
        if len(self.known) > WORDS_REMEMBERED:
            self.known.clear()
        for k, part in enumerate(self.splits_special.split(text or "")):
            if k % 2:
                parts.append(np.array([self.special[part]], np.uint32).tobytes())
                continue
            words = self.words.findall(lower_case(unicodedata.normalize("NFC", part)))
            for word in set(words):
                if word not in self.known:
                    self.known[word] = self.encode_word(word).tobytes()
            parts.extend(map(self.known.__getitem__, words))
        return np.frombuffer(b"".join(parts), np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' texts with blanks between them, which is how a file without a decoder is decoded."""
        return self.texts.join(ids)[:-1].decode()


def encoded_documents(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode every whole text and decode it again: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    ``ids_sha256`` is taken over the decimal ids with one blank between them, ``decoded_sha256``
    over the decoded text in UTF-8. NULL and empty texts have no ids; repeated rows stay;
    an empty table gives no rows; other columns are ignored.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = kept_in_worker(BacktrackingEncoder, tokenizer_json)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = encoder.encode(text)
                rows.append((len(ids), hashlib.sha256(encoder.numbers.join(ids)[:-1]).hexdigest(),
                             hashlib.sha256(encoder.decode(ids).encode()).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    return with_number(documents.select(id_text("doc_id"), "text").mapInPandas(
        encode, "doc_id string, n_tokens long, ids_sha256 string, decoded_sha256 string"), "doc_id")


def encode_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Encode and decode all documents."""
    return encoded_documents(read_table(spark, tables, "documents"), tokenizer_file(TOKENIZER))
