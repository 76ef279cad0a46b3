"""Token ids of whole texts, encoding each distinct piece of text once.

The tokenizers used here never join a character with a blank after it, nor a letter
with a full stop or comma, so a text's ids are the ids of such pieces one after
another. Words repeat, so most pieces come from a dictionary instead of the tokenizer.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from itertools import accumulate

import numpy as np

#: The characters of Unicode's White_Space property.
BLANKS = "\t\n\v\f\r \x85\xa0" + "".join(map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
#: Letters that end in a mark once they are normalized and in lower case. A full stop joins such a mark.
MARKED = "".join(c for c in map(chr, range(0x80, 0x30000))
                 if c.isalpha() and not unicodedata.normalize("NFC", c).lower()[-1].isalpha())
#: A word up to a blank, full stop or comma; else blanks with all that follows up to the next blank.
PIECE = re.compile(f"[{BLANKS}]?[^\\W\\d_]+(?<![{MARKED}])(?![^{BLANKS}.,])|[{BLANKS}]*[^{BLANKS}]+|[{BLANKS}]+")
#: Characters of the longest piece that is worth remembering.
LONGEST_KEPT = 64
#: What an entry of the dictionary takes besides its characters and ids, in bytes.
ENTRY_BYTES = 200


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others get the characters from 256 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class ByteMerges:
    """The merges of a plain byte-level tokenizer file, run by ``tiktoken``, which gives the same ids faster."""

    PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

    def __init__(self, file: dict):
        import tiktoken

        bytes_of = {character: byte for byte, character in enumerate(byte_characters())}
        ranks = {bytes(map(bytes_of.__getitem__, token)): k for token, k in file["model"]["vocab"].items()}
        self.encoding = tiktoken.Encoding("merges", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths[list(ranks.values())] = list(map(len, ranks))
        self.special = re.compile("|".join(re.escape(token["content"]) for token in file["added_tokens"]) or r"(?!)")

    @classmethod
    def of(cls, file: dict) -> ByteMerges | None:
        """None for files that do more than merge the bytes of the text as it is."""
        steps, model = file["pre_tokenizer"], file["model"]
        plain = (file["normalizer"] is None and steps["type"] == "ByteLevel" and steps["use_regex"]
                 and not steps["add_prefix_space"] and not model["end_of_word_suffix"] and not model["ignore_merges"])
        in_order = plain and all(model["vocab"]["".join(pair)] == 256 + k for k, pair in enumerate(model["merges"]))
        return cls(file) if in_order else None

    def encode(self, pieces: list[str]) -> tuple[bytes, list[int]]:
        """The ids of all pieces, and how many there are up to the end of each piece."""
        ids = np.array(self.encoding.encode_ordinary("".join(pieces)), "<u4")
        ends = np.cumsum([len(piece.encode()) for piece in pieces])
        return ids.tobytes(), (np.searchsorted(np.cumsum(self.lengths[ids]), ends) + 1).tolist()


class WordMerges:
    """The merges of a tokenizer file that encodes lower-case words by themselves, run by ``tiktoken`` on Latin text.

    The file marks the end of a word. Here a blank does, which no word holds. ASCII and the letters of Latin-1
    have one form only, so lower case is all that remains of the file's normalization.
    """

    WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
    LATIN = re.compile(r"[\x00-\x7fÀ-ÖØ-öø-ÿ]*")
    LATIN_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\t-\r a-z0-9ß-öø-ÿ]+")

    def __init__(self, file: dict):
        import tiktoken

        bytes_of = {character: byte for byte, character in enumerate(byte_characters())}
        suffix, ranks = file["model"]["end_of_word_suffix"], {}
        special = [token["content"] for token in file["added_tokens"]]
        for token, k in file["model"]["vocab"].items():
            if token not in special:
                word = token.removesuffix(suffix)
                ranks[bytes(map(bytes_of.__getitem__, word)) + b" " * (word != token)] = k
        self.encoding = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths[list(ranks.values())] = list(map(len, ranks))
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")

    @classmethod
    def of(cls, file: dict) -> WordMerges | None:
        """None for files that prepare texts in another way or whose merges are not in the order of their tokens."""
        steps, model = file["pre_tokenizer"], file["model"]
        if (file["normalizer"] or {}).get("type") != "Sequence" or steps["type"] != "Sequence" or not model["end_of_word_suffix"]:
            return None
        split, *others = steps["pretokenizers"]
        plain = ([step["type"] for step in file["normalizer"]["normalizers"]] == ["NFC", "Replace", "Lowercase"]
                 and file["normalizer"]["normalizers"][1] == {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
                 and split == {"type": "Split", "pattern": {"Regex": cls.WORDS}, "behavior": "Removed", "invert": True}
                 and [(step["type"], step["add_prefix_space"], step["use_regex"]) for step in others] == [("ByteLevel", False, False)]
                 and not model["ignore_merges"])
        in_order = plain and all(model["vocab"]["".join(pair)] == 512 + k for k, pair in enumerate(model["merges"]))
        return cls(file) if in_order else None

    def takes(self, piece: str) -> bool:
        return bool(self.LATIN.fullmatch(piece)) and not self.special.search(piece)

    def encode(self, pieces: list[str]) -> tuple[bytes, list[int]]:
        """The ids of all pieces, and how many there are up to the end of each piece."""
        words = [" ".join([*self.LATIN_WORDS.findall(piece.lower()), ""]) for piece in pieces]
        ids = np.array(self.encoding.encode_ordinary("".join(words)), "<u4")
        ends = np.cumsum([len(word.encode()) for word in words])
        return ids.tobytes(), np.searchsorted(np.cumsum(self.lengths[ids]), ends, "right").tolist()


class PieceEncoder:
    """Encodes texts into little-endian unsigned 32-bit ids, without added special tokens.

    Pieces are remembered until they take ``remembered_bytes``; then the dictionary starts anew.
    """

    def __init__(self, tokenizer_json: str, remembered_bytes: int = 160_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        file = json.loads(tokenizer_json)
        self.merges = ByteMerges.of(file)
        self.words = WordMerges.of(file)
        self.known: dict[str, bytes] = {}
        self.remembered_bytes = remembered_bytes
        self.size = 0

    def encode(self, text: str | None) -> bytes:
        pieces = PIECE.findall(text or "")
        known = self.known
        new = set(pieces).difference(known)
        if not new:
            return b"".join(map(known.__getitem__, pieces))
        self._learn(new)
        ids = b"".join(map(known.__getitem__, pieces))
        for piece in new:
            if len(piece) > LONGEST_KEPT:
                del known[piece]
            else:
                self.size += ENTRY_BYTES + len(piece) + len(known[piece])
        if self.size > self.remembered_bytes:
            known.clear()
            self.size = 0
        return ids

    def _learn(self, new: set[str]) -> None:
        """Encode new pieces: in one text, as far as their boundaries hold there too."""
        if self.words:
            latin = list(filter(self.words.takes, new))
            self._remember(latin, *self.words.encode(latin))
            new = new.difference(latin)
            if not new:
                return
        joined = [piece for piece in new if piece[0] in BLANKS and piece[-1] not in BLANKS]
        if self.merges:
            joined = [piece for piece in joined if not self.merges.special.search(piece)]
            ids, cuts = self.merges.encode(joined)
        else:
            encoding = self.tokenizer.encode("".join(joined), add_special_tokens=False)
            ids = np.array(encoding.ids, "<u4").tobytes()
            cuts = np.searchsorted([start for start, _ in encoding.offsets], list(accumulate(map(len, joined)))).tolist()
        self._remember(joined, ids, cuts)
        for piece in new:
            if piece not in self.known:
                self.known[piece] = np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()

    def _remember(self, pieces: list[str], ids: bytes, cuts: list[int]) -> None:
        cuts = [4 * cut for cut in cuts]
        self.known.update((piece, ids[a:b]) for piece, a, b in zip(pieces, [0, *cuts], cuts))
