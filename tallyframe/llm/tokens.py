"""Token ids of whole texts by a byte-level BPE vocabulary."""

from __future__ import annotations

import array
import base64
import os
import re

import tiktoken

#: How the vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words kept with their ids, per encoder, and the longest one kept.
KNOWN_WORDS, LONGEST = 500_000, 32

#: The vocabulary's special token and its id.
SPECIAL, SPECIAL_ID = "<|endoftext|>", 50256

_DOUBLE_SPACE = re.compile(r"\s\s")


def vocabulary(path: str | None = None) -> str:
    """The rank file ``path``, or the one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Encoder:
    """Encodes texts to packed ids, 32-bit and little-endian. ``SPECIAL`` in a
    text is ordinary text, or with ``special`` the one id ``SPECIAL_ID``.

    A split never joins characters across a single space and the word before
    it, so a text without double white space is encoded word by word, and
    frequent words come from memory."""

    def __init__(self, path: str | None = None, special: bool = False):
        self._special = special
        with open(vocabulary(path), "rb") as lines:
            ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
        self._plain = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        piece, text = self._plain._encode_single_piece, self._plain._core_bpe.encode_ordinary

        class Words(dict):
            def __missing__(self, word: str) -> bytes:
                # letters alone are never split further
                ids = piece(" " + word) if word.isalpha() else text(" " + word)
                packed = array.array("I", ids).tobytes()
                if len(self) < KNOWN_WORDS and len(word) <= LONGEST:
                    self[word] = packed
                return packed

        self._words = Words()

    def _encode(self, text: str) -> bytes:
        ids = array.array("I", self._plain.encode_ordinary(text))
        return ids.tobytes()

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self._special and SPECIAL in text:  # what stands around it is encoded by itself
            return array.array("I", [SPECIAL_ID]).tobytes().join(map(self, text.split(SPECIAL)))
        if _DOUBLE_SPACE.search(text):
            return self._encode(text)
        first, *rest = text.split(" ")
        return self._encode(first) + b"".join(map(self._words.__getitem__, rest))
