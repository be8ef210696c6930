"""Token ids of whole texts, as a ``tokenizers`` file gives them.

Tokenizers that first cut a text into words encode each word by itself, so a
word seen before needs no second encoding. ``TextEncoder`` keeps the ids of
words it has met and asks the library only for new ones.

Texts are cut in front of blanks that follow a word: there such tokenizers
always begin a new word. Most of them also cut between letters, signs and
digits. Of texts in common alphabets the runs of these are kept instead: there
are far fewer of them than of words with the signs around them. Texts with other
white space between words (such as no-break spaces) and tokenizers with other
rules are encoded whole.
"""

from __future__ import annotations

import json
import os
import re
import struct
from functools import lru_cache

import numpy as np

PIECE = re.compile(r"[ \t\n\r]*[^ \t\n\r]+|[ \t\n\r]+")
# Latin, Greek and Cyrillic letters, and signs other than the apostrophe, which may
# belong to the letters after it. None of them changes with its neighbours.
LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ɏΑ-ΡΣ-ώЀ-ҁҊ-ԯ"
SIGNS = r"!-&(-/:-@\[-`{-~¡-©«¬®-±´¶-¸»¿×÷\u2010-\u2027€"
RUN = re.compile(rf"[ \t\n\r]*(?:[{LETTERS}]+|[{SIGNS}]*'[{SIGNS}'{LETTERS}]*|[{SIGNS}]+|[0-9]+)|[ \t\n\r]+")
LETTER_RUN = re.compile(f" ?[{LETTERS}]+")
OTHER = re.compile(rf"[^ \t\n\r{LETTERS}{SIGNS}'0-9]")
OTHER_SPACE = re.compile(r"[^\S \t\n\r]|[\x85᠎​﻿]")
# Words kept per Python worker (about 200 bytes each).
KNOWN_WORDS = 400_000
ID_TYPE = np.dtype("<u4")


def _starts_words_at_blanks(rules: dict | None) -> bool:
    """Whether the file's word rule always cuts in front of blanks."""
    if rules is None:
        return False
    if rules["type"] == "Sequence":
        return _starts_words_at_blanks(rules["pretokenizers"][0])
    if rules["type"] == "ByteLevel":
        return rules.get("use_regex", True) and not rules.get("add_prefix_space")
    return rules["type"] == "Split" and rules["behavior"] == "Removed" and rules["invert"]


class Spelling(dict):
    """How a tokenizer writes each character of a word before it merges them."""

    def __init__(self, tokenizer):
        self.normalizer, self.cut = tokenizer.normalizer, tokenizer.pre_tokenizer.pre_tokenize_str

    def words(self, text: str) -> list[str]:
        return [word for word, _ in self.cut(self.normalizer.normalize_str(text) if self.normalizer else text)]

    def __missing__(self, code: int) -> str:
        return self.setdefault(code, "".join(self.words(chr(code))))

    def keeps_runs(self) -> bool:
        """Whether the file's rules cut after each match of ``RUN``, and take letters
        one by one: tries every sign between letters and digits, and all letters."""
        known = list(map(chr, range(0x20AD)))
        text = "".join(f" Ab{sign}Cd1{sign}2Ef3{sign}" for sign in known if re.match(f"[{SIGNS}]", sign))
        ends = {end for _, (_, end) in self.cut(text)}
        letters = " " + "".join(letter for letter in known if re.match(f"[{LETTERS}]", letter))
        return all(run.end() in ends for run in RUN.finditer(text)) and self.words(letters) == [letters.translate(self)]


def _byte_lengths(tokenizer, rules: dict) -> np.ndarray | None:
    """UTF-8 bytes that each id stands for, if the file's ids always spell out the
    text: it is cut into bytes, and no text is changed before."""
    if rules["normalizer"] is not None or rules["pre_tokenizer"]["type"] != "ByteLevel":
        return None
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    for token, number in vocabulary.items():
        lengths[number] = len(token)  # a character for each byte
    for number, added in tokenizer.get_added_tokens_decoder().items():
        lengths[number] = len(added.content.encode())
    return lengths


class TextEncoder:
    """Encodes texts with the tokenizer file at ``path``, without truncation,
    padding or added special tokens. Special strings inside a text become
    special tokens, as is the library's default."""

    def __init__(self, path: str, known_words: int = KNOWN_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        self.by_word = _starts_words_at_blanks(rules["pre_tokenizer"])
        self.tokenizer = Tokenizer.from_file(path)
        self.byte_lengths = _byte_lengths(self.tokenizer, rules) if self.by_word else None
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.spelling, self.model = Spelling(self.tokenizer) if self.by_word else None, self.tokenizer.model
        self.by_run = self.by_word and not any(token.normalized for token in added) and self.spelling.keeps_runs()
        self.added = [token.content for token in added]
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}
        self.known_words = known_words

    def encode_whole(self, text: str):
        """The library's own encoding of ``text``, with character offsets."""
        return self.tokenizer.encode(text, add_special_tokens=False)

    def id_bytes(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if not self.by_word:
            return np.array(self.encode_whole(text).ids, ID_TYPE).tobytes()
        by_run = self.by_run and not OTHER.search(text) and not any(token in text for token in self.added)
        if by_run:
            pieces = RUN.findall(text)
        elif "  " in text or "\n " in text or " \n" in text or "\t" in text or "\r" in text:
            pieces = PIECE.findall(text)
        else:
            pieces = text.replace(" ", "\0 ").split("\0") if "\0" not in text else PIECE.findall(text)
        found = list(map(self.known.get, pieces))
        if None in found:
            new = {piece for piece, ids in zip(pieces, found) if ids is None}
            if not by_run and OTHER_SPACE.search("".join(new)):
                return np.array(self.encode_whole(text).ids, ID_TYPE).tobytes()
            if len(self.known) > self.known_words:
                self.known.clear()
            if by_run:
                new = self._learn_letters(new)
            self._learn(new)
            found = [self.known[piece] if ids is None else ids for piece, ids in zip(pieces, found)]
        return b"".join(found)

    def _learn_letters(self, new: set[str]) -> set[str]:
        """Encode runs of letters, which are words by themselves; returns the rest."""
        rest = set()
        for run in new:
            if LETTER_RUN.fullmatch(run):
                ids = [token.id for token in self.model.tokenize(run.translate(self.spelling))]
                self.known[run] = struct.pack(f"<{len(ids)}I", *ids)
            else:
                rest.add(run)
        return rest

    def _word_ends(self, found, ids: np.ndarray, words: list[str]) -> np.ndarray:
        """How many ids of ``found`` come before each word's end. Offsets take long
        to read, so they are used only where the ids' bytes don't add up."""
        if self.byte_lengths is not None:
            ends = np.cumsum(np.fromiter((len(word.encode()) for word in words), np.int64, len(words)))
            upto = np.cumsum(self.byte_lengths[ids])
            if upto[-1] == ends[-1]:
                return np.searchsorted(upto, ends) + 1
        starts = np.array(found.offsets, np.int64).reshape(-1, 2)[:, 0]
        return np.searchsorted(starts, np.cumsum(np.fromiter(map(len, words), np.int64, len(words))))

    def _learn(self, new: set[str]) -> None:
        """Encode new words together, then cut the ids at the words' ends."""
        words = [piece for piece in new if piece[:1] in (" ", "\n") and not piece.isspace()]
        for piece in new.difference(words):
            self.known[piece] = np.array(self.encode_whole(piece).ids, ID_TYPE).tobytes()
        if words:
            found = self.encode_whole("".join(words))
            numbers = np.array(found.ids, ID_TYPE)
            ids, start = numbers.tobytes(), 0
            for piece, end in zip(words, (4 * self._word_ends(found, numbers, words)).tolist()):
                self.known[piece] = ids[start:end]
                start = end


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of this Python worker for the file at ``path``."""
    return TextEncoder(path)
