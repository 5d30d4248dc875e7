"""Token ids of whole texts, computed once for each different word."""

from __future__ import annotations

import base64
import re

import numpy as np
import tiktoken

#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: No split part reaches across a single space from its left, if neither neighbour is white space.
CUT = re.compile(r"(?<=\S)(?= \S)")
#: Words whose ids a Python worker keeps, about 40 MB. Frequent words are among the first to come; further
#: ones are encoded in every batch.
KEPT_WORDS = 200_000


class CachedTokenizer:
    """The ids of a byte-level BPE vocabulary, given as a file of ranks.

    The names of special tokens in a text are read as ordinary text. Most words of a corpus are
    repeated, so ids are kept by word. New words are encoded together, and told apart by the number
    of bytes of each token."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.token_bytes[rank] = len(token)
        self.known: dict[str, bytes] = {}

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(text), np.uint32)

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        found = {x: self._encode(x).tobytes() for x in words if x[:1] != " "}
        spaced = [x for x in words if x[:1] == " "]
        for at in range(0, len(spaced), 2000):
            part = spaced[at: at + 2000]
            ids = self._encode("".join(part))
            ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum([len(x.encode()) for x in part])) + 1
            ids, start = ids.tobytes(), 0
            for word, end in zip(part, (4 * ends).tolist(), strict=True):
                found[word] = ids[start:end]
                start = end
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        known, parts = self.known, [CUT.split(x) if x else [] for x in texts]
        new = self._learn(list({word for words in parts for word in words if word not in known}))
        if len(known) + len(new) <= KEPT_WORDS:
            known.update(new)
            return [b"".join([known[word] for word in words]) for words in parts]
        return [b"".join([known.get(word) or new[word] for word in words]) for words in parts]
