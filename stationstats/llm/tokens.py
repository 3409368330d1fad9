"""Token ids of texts from a ``tokenizers`` vocabulary file, fast for texts of many rare words."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

from tokenizers import Tokenizer

# Words kept per worker process, about 200 MB; the store is emptied when it is full.
KEPT_WORDS = 800_000

# Letters of the Latin-1 block; with ASCII they are the alphabet of the short way below.
_LETTERS = "A-Za-zµÀ-ÖØ-öø-ÿ"
_KNOWN = re.compile(rf"[\t\n\r\x20-\x7e{_LETTERS}]*").fullmatch
# The byte-level pre-tokenizer's split, which within that alphabet needs no Unicode tables.
_PIECES = re.compile(rf"'(?:[sdmt]|ll|ve|re)| ?[{_LETTERS}]+| ?[0-9]+| ?[^\s0-9{_LETTERS}]+|\s+(?!\S)|\s+").findall
# A space before a visible character always starts a new piece.
_WORDS = re.compile(r" (?=\S)").split


def default_vocabulary() -> str:
    """``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[int, str]:
    """The byte-level alphabet: visible Latin-1 characters stand for themselves, others for 256 and up."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def encoder(path: str) -> Callable[[str], bytes]:
    """A function from a text to its ids as little-endian unsigned 32-bit integers.

    The result equals ``Tokenizer.encode(text, add_special_tokens=False)``.  Texts are
    cut before words, and each word's ids are remembered, since most words recur.  Words
    outside Latin-1, texts that spell out an added token, and vocabularies that are not
    plain byte-level ones go through ``encode`` itself.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    plain = (tokenizer.normalizer is None and "ByteLevel" in str(tokenizer.pre_tokenizer)
             and "Sequence" not in str(tokenizer.pre_tokenizer) and not tokenizer.pre_tokenizer.add_prefix_space)
    letters, tokenize = _byte_letters(), tokenizer.model.tokenize
    space = letters[32]

    def spelt(piece: str) -> str:
        """A piece in the byte-level alphabet, where only the space differs for visible ASCII."""
        if piece.isascii() and piece.isprintable():
            return piece.replace(" ", space)
        return piece.encode().decode("latin-1").translate(letters)

    def whole(text: str) -> bytes:
        return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def word(text: str) -> bytes:
        if text.isascii() and text[1:].isalpha() and text[0] == " ":
            return array("I", [t.id for t in tokenize(space + text[1:])]).tobytes()
        if not _KNOWN(text):
            return whole(text)
        return array("I", [t.id for p in _PIECES(text) for t in tokenize(spelt(p))]).tobytes()

    class Known(dict):
        def __missing__(self, text: str) -> bytes:
            ids = self[text] = word(" " + text)
            return ids

    known = Known()

    def encode(text: str) -> bytes:
        if not plain or any(a in text for a in added):
            return whole(text)
        first, *rest = _WORDS(text)
        if len(known) > KEPT_WORDS:
            known.clear()
        return word(first) + b"".join(map(known.__getitem__, rest))

    return encode
