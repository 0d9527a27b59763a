"""Token ids of whole texts at the speed of a dictionary lookup per word."""

from __future__ import annotations

import os
import re
from array import array
from functools import cache
from itertools import islice
from unicodedata import is_normalized

from tokenizers import Tokenizer

END_ID = 1
CACHED_WORDS = 800_000
LETTERS_AND_MARKS = re.compile(rb"([a-z\x80-\xff]+)([.,!?;:]*)")


def _byte_characters() -> dict[int, int]:
    """The characters that byte-level vocabularies write for bytes: printable ones as they are, the rest from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (byte for byte in range(256) if byte not in printable)
    return {byte: 256 + i for i, byte in enumerate(others)}


BYTE_CHARACTERS = _byte_characters()


class WordTokenizer(dict):
    """A tokenizer that remembers the ids of the words it has met.

    Tokenizers that discard white space give a text the ids of its words in a
    row, so each distinct word is encoded once and looked up from then on.
    For any other tokenizer, and for texts that may hold one of its special
    tokens, whole texts are encoded.  Where the tokenizer also sets letters
    apart from punctuation, a word of lower-case letters goes straight to its
    merge rules, which is several times faster.  Ids are kept as 32-bit
    numbers, little-endian.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            self.tokenizer = Tokenizer.from_str(file.read())
        self.merge_rules = self.tokenizer.model
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_word = self._encode(" Ab \n cd,\tEf ") == b"".join(map(self._encode, ["Ab", "cd,", "Ef"]))
        self.folds_case = [*map(self._encode, ["WORD", "É"])] == [*map(self._encode, ["word", "é"])]
        samples = ["straße", "naïveté", "words", "the", "ein", "слово"]
        self.merges_letters = self.folds_case and all(
            self._encode(word + mark) == self._merge(word.encode()) + self._encode(mark)
            for word in samples
            for mark in (",", "?!", ".")
        )

    def _encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _merge(self, letters: bytes) -> bytes:
        text = letters.decode() if letters.isascii() else letters.decode("latin-1").translate(BYTE_CHARACTERS)
        return array("I", [token.id for token in self.merge_rules.tokenize(text)]).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        found = LETTERS_AND_MARKS.fullmatch(word) if self.merges_letters else None
        if found and (found[1].isascii() or _lower_letters(found[1].decode("utf-8"))):
            self[word] = self._merge(found[1]) + (self._marks(found[2]) if found[2] else b"")
        else:
            self[word] = self._encode(word.decode("utf-8"))
        return self[word]

    def _marks(self, marks: bytes) -> bytes:
        if marks not in self:
            self[marks] = self._encode(marks.decode())
        return self[marks]

    def ids(self, text: str) -> bytes:
        """The ids of ``text``, four bytes each, without an end token."""
        data = text.encode("utf-8", "replace")
        folded = data.lower()
        if not self.by_word or any(token in folded for token in self.special):
            return self._encode(text)
        if len(self) > CACHED_WORDS:
            early = dict(islice(self.items(), CACHED_WORDS // 2))  # words met early are the frequent ones
            self.clear()
            self.update(early)
        return b"".join(map(self.__getitem__, (folded if self.folds_case else data).split()))


def _lower_letters(text: str) -> bool:
    return text.isalpha() and text == text.lower() and is_normalized("NFC", text)


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per file and Python process, so its words stay known from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(path)
