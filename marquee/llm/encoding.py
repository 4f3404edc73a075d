"""Token ids of whole texts, with every distinct word encoded only once."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# White space as the tokenizers see it: unlike Python's, without the separators 1C to 1F.
WORDS = re.compile(r" ?[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+(?![\S\x1c-\x1f])|[^\S\x1c-\x1f]+")
# Texts of Latin and Cyrillic letters, digits, signs and blanks, which no normalisation changes but for lower case.
_LETTERS = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131\u0134-\u013e\u0141-\u0148\u014a-\u017e\u0400-\u045f"
_SIMPLE = re.compile(rf"[{_LETTERS}\t-\r\x20-\x7e\u2010-\u2027]*")
# How byte-level tokenizers cut text that their file names no other pattern for.
_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_KNOWN_WORDS = 400_000  # per worker process; then the memory is emptied
_AT_ONCE = 2000


def byte_letters() -> dict[int, int]:
    """The character that stands for each byte in byte-level vocabularies:
    itself if it is visible, else the next one from 256 on."""
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    return {b: 256 + k for k, b in enumerate(hidden)}


def _for_simple_texts(pattern: str) -> re.Pattern:
    """The pattern with the letters and digits that simple texts have in place of all of Unicode's."""
    in_brackets = re.sub(r"\[[^]]*\]|\\p\{[LN]\}", lambda m: m[0] if m[0][0] == "[" else f"[{m[0]}]", pattern)
    return re.compile(in_brackets.replace(r"\p{L}", _LETTERS).replace(r"\p{N}", "0-9"))


class _Pieces(dict):
    """The ids of the pieces of simple texts, straight from the merges of a byte-level tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        rules = json.loads(tokenizer.to_str())
        parts = lambda rule, name: (rule or {}).get(name) or [rule or {}]
        patterns = [p["pattern"]["Regex"] for p in parts(rules["pre_tokenizer"], "pretokenizers") if p.get("type") == "Split"]
        self.find = _for_simple_texts(patterns[0] if patterns else _PIECES).findall
        self.lower = any(n.get("type") == "Lowercase" for n in parts(rules["normalizer"], "normalizers"))
        self.letters, self.model = byte_letters(), tokenizer.model
        self.space = chr(self.letters[ord(" ")])

    def __missing__(self, piece: str) -> bytes:
        if piece.isascii() and piece.isprintable():
            letters = piece.replace(" ", self.space)
        else:
            letters = piece.encode().decode("latin-1").translate(self.letters)
        self[piece] = ids = np.array([t.id for t in self.model.tokenize(letters)], "<u4").tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > _KNOWN_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, self.find(text.lower() if self.lower else text)))


class WordEncoder:
    """Encodes texts by a tokenizer file, remembering the ids of words or of the pieces that the file cuts them into.

    Made for byte-pair vocabularies whose merges stay within a word and the
    space before it, so that a text's ids are those of its words in a row.
    Texts that contain the string of an added token, such as an end mark, are
    encoded as wholes, as that token splits them and has an id of its own.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        added = self._tokenizer.get_added_tokens_decoder()
        self._mark_id, self._mark = next(((i, t.content) for i, t in added.items() if t.special), (None, None))
        self._added = [t.content for t in added.values()]
        self._known: dict[str, bytes] = {}
        self._pieces = _Pieces(self._tokenizer)

    @property
    def vocabulary_size(self) -> int:
        return self._tokenizer.get_vocab_size()

    def _learn(self, words: list[str]) -> None:
        """Words are encoded together, with a special token between each two to tell them apart."""
        for k in range(0, len(words), _AT_ONCE):
            some = words[k:k + _AT_ONCE]
            ids = np.array(self._tokenizer.encode(self._mark.join(some), add_special_tokens=False).ids, "<u4")
            ends = np.append(np.flatnonzero(ids == self._mark_id), len(ids)) * 4
            starts, raw = np.append(0, ends[:-1] + 4).tolist(), ids.tobytes()
            self._known.update(zip(some, (raw[a:b] for a, b in zip(starts, ends.tolist(), strict=True)), strict=True))

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        text = text or ""
        if any(token in text for token in self._added):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if _SIMPLE.fullmatch(text):
            return self._pieces.encode(text)
        words = WORDS.findall(text)
        new = [w for w in dict.fromkeys(words) if w not in self._known]
        if new:
            if len(self._known) + len(new) > _KNOWN_WORDS:
                self._known.clear()
                new = list(dict.fromkeys(words))
            self._learn(new)
        return b"".join(map(self._known.__getitem__, words))


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The worker process's encoder for a tokenizer file."""
    return WordEncoder(path)
