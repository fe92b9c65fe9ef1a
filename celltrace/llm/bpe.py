"""Byte-level byte-pair encoding and decoding by tree reduction.

A span is cut in halves, each half is encoded, and the halves are joined. A join re-encodes a
window around the boundary, which grows until each token beside the window is *stable* with its
new neighbour: encoding the two together gives the same two. That is enough for the whole. The
first merge to cross a boundary between two tokens would also happen when only these two are
encoded, so a sequence whose neighbours are all stable is the encoding of its bytes.
"""

from __future__ import annotations

import base64
import heapq
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from celltrace.llm.tokens import TextEncoder, packed

#: Public split pattern of the byte-level vocabulary: contractions, words, numbers, signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def parse_ranks(text: str) -> dict[bytes, int]:
    """Ranks from the lines of a rank file: base64 of the token's bytes, then its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, text.splitlines()) if token}


class BytePairEncoder:
    def __init__(self, ranks: dict[bytes, int], leaf_bytes: int = 16):
        self._ranks, self._leaf = ranks, max(1, leaf_bytes)
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._stable = lru_cache(1 << 16)(lambda a, b: self._merge(self._bytes[a] + self._bytes[b]) == [a, b])

    def _merge(self, span: bytes) -> list[int]:
        """Merge the pair of lowest rank, the leftmost first, until none is left."""
        ranks, end = self._ranks, len(span)
        after = list(range(1, end + 1))  # where the part that starts here ends
        before = list(range(-1, end - 1))
        heap = [(r, i, i + 2) for i in range(end - 1) if (r := ranks.get(span[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            j = after[i]
            if j < 0 or j >= end or after[j] != stop:
                continue  # one of the two parts has been merged meanwhile
            after[i], after[j] = stop, -1
            if stop < end:
                before[stop] = i
                if (r := ranks.get(span[i : after[stop]])) is not None:
                    heapq.heappush(heap, (r, i, after[stop]))
            if (k := before[i]) >= 0 and (r := ranks.get(span[k:stop])) is not None:
                heapq.heappush(heap, (r, k, stop))
        out, i = [], 0
        while i < end:
            out.append(ranks[span[i : after[i]]])
            i = after[i]
        return out

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        i = j = 1
        while True:
            window = self._merge(b"".join(map(self._bytes.__getitem__, left[-i:] + right[:j])))
            held_left = i >= len(left) or self._stable(left[-i - 1], window[0])
            held_right = j >= len(right) or self._stable(window[-1], right[j])
            if held_left and held_right:
                return left[:-i] + window + right[j:]
            i, j = i if held_left else 2 * i, j if held_right else 2 * j

    def _tree(self, span: bytes) -> list[int]:
        if len(span) <= self._leaf:
            return self._merge(span)
        middle = len(span) // 2
        return self._join(self._tree(span[:middle]), self._tree(span[middle:]))

    def encode(self, span: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        whole = self._ranks.get(span)
        return self._tree(span) if whole is None else [whole]

    def decode(self, ids: np.ndarray, leaf_ids: int = 4096) -> bytes:
        """Bytes of ids, joined up the same kind of tree."""
        if len(ids) <= leaf_ids:
            return b"".join(map(self._bytes.__getitem__, ids.tolist()))
        middle = len(ids) // 2
        return self.decode(ids[:middle], leaf_ids) + self.decode(ids[middle:], leaf_ids)


def text_encoder(pairs: BytePairEncoder) -> TextEncoder:
    """Encoder of whole texts that encodes each match of the split pattern separately."""
    import regex

    matches = regex.compile(SPLIT_PATTERN).findall
    return TextEncoder(
        lambda runs: [packed([i for m in matches(run) for i in pairs.encode(m.encode("utf-8"))]) for run in runs],
        encode_words=lambda words: [packed(pairs.encode(b" " + w.encode("utf-8"))) for w in words],
    )


def encoded(text: Column, rank_file: str) -> Column:
    """Struct of ``ids`` (little-endian 32-bit integers) and ``decoded`` (their bytes) for a text
    column; ``rank_file`` is the content of a rank file. Null texts count as empty."""

    @F.pandas_udf("ids binary, decoded binary")
    def encode(texts: pd.Series) -> pd.DataFrame:
        pairs, encoder = _encoders(rank_file)
        ids = encoder.all_ids(texts)
        return pd.DataFrame({"ids": [i.tobytes() for i in ids], "decoded": [pairs.decode(i) for i in ids]})

    return encode(text)


@lru_cache(1)
def _encoders(rank_file: str) -> tuple[BytePairEncoder, TextEncoder]:
    pairs = BytePairEncoder(parse_ranks(rank_file))
    return pairs, text_encoder(pairs)


