"""Token ids of texts by a tokenizer file, fast for natural text.

Byte-level tokenizers never join tokens across a single space between two
words.  Such texts are cut there, and each distinct piece is tokenized once
per worker process.  The ids equal those of encoding the whole text.  Texts with
the string of an added token, such as an end mark, are encoded whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

MAX_CACHED = 1_000_000
# How byte-level tokenizers cut a text into words before merging bytes.
WORD = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def default_tokenizer() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def byte_characters() -> dict[int, str]:
    """The printable character by which a byte-level vocabulary writes each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {byte: chr(byte) for byte in shown} | {byte: chr(256 + i) for i, byte in enumerate(hidden)}


class Known(dict):
    """Results of a function, kept by argument."""

    def __init__(self, find: Callable[[str], bytes | None]) -> None:
        super().__init__()
        self.find = find

    def __missing__(self, key: str) -> bytes | None:
        found = self[key] = self.find(key)
        return found


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit token ids."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        cut = self.tokenizer.pre_tokenizer
        self.by_piece = isinstance(cut, ByteLevel) and cut.use_regex and not cut.add_prefix_space and self.tokenizer.normalizer is None
        self.characters = byte_characters()
        self.packed = [i.to_bytes(4, "little") for i in range(max(self.tokenizer.get_vocab().values()) + 1)]
        self.words = Known(self._word)
        self.pieces = Known(self._piece)

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_piece:
            found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            return [np.array(x.ids, dtype="<u4").tobytes() for x in found]
        return [self._encode(text) for text in texts]

    def _encode(self, text: str) -> bytes:
        if any(token in text for token in self.added):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        for known in (self.pieces, self.words):
            if len(known) > MAX_CACHED:
                known.clear()
        head, *tail = text.split(" ")
        if not (tail and head[-1:].isspace()):
            try:
                return self._tokens(head) + b"".join(map(self.pieces.__getitem__, tail))
            except TypeError:  # a piece that can't stand alone
                pass
        head, *tail = SINGLE_SPACE.split(text)
        return self._tokens(head) + b"".join(self._tokens(" " + piece) for piece in tail)

    def _piece(self, piece: str) -> bytes | None:
        """The tokens of a space and ``piece``; none if white space at its edge may share a token with its neighbour."""
        # Most pieces are letters, perhaps with a sign after them.
        if piece.isalpha():
            return self.words[" " + piece]
        if piece[:-1].isalpha() and piece[-1] in ",.":
            return self.words[" " + piece[:-1]] + self.words[piece[-1]]
        return self._tokens(" " + piece) if piece and piece == piece.strip() else None

    def _tokens(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, WORD.findall(text)))

    def _word(self, word: str) -> bytes:
        shown = word.encode().decode("latin-1").translate(self.characters)
        return b"".join([self.packed[x.id] for x in self.tokenizer.model.tokenize(shown)])


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """This process's encoder for a tokenizer file."""
    return Encoder(path)
