"""SimHash fingerprints and groups of documents whose fingerprints differ in few bits.

Distinct fingerprints are compared by a self-join of binary tries. A trie node is a run of sorted
fingerprints with a common beginning; pairs of nodes are descended together, each differing bit is
counted, and a pair is dropped once it has more than the allowed number. Of the ``max_bits + 1``
blocks of a fingerprint, two that differ in ``max_bits`` bits share at least one, so fingerprints
are dealt to tasks by each of their blocks and no link is lost. A task reports only links that join
groups it had not joined before, so a crowd of near copies gives no more rows than it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltrace.llm.common import written
from celltrace.operators.colocation import connected_components


def simhash(text: str | None, words: int = 3, seed: int = 42) -> int:
    """64-bit fingerprint of a text's word shingles, repeats included; 0 for a text without words.

    Words are cut at ASCII white space and A-Z lower-cased, which is what bytes do by default. A
    bit is set if it is set in over half of the shingles' hashes.
    """
    parts = (text or "").encode("utf-8").lower().split()
    if not parts:
        return 0
    shingles = [b" ".join(s) for s in zip(*(parts[i:] for i in range(words)), strict=False)] or [b" ".join(parts)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in shingles), "<u8", len(shingles))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words: int = 3) -> Column:
    """:func:`simhash` of a text column as a signed long."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, words) for t in texts], np.uint64).view(np.int64))

    return hashed(text)


class _Groups:
    """Groups of positions, merged by links given as arrays."""

    def __init__(self, n: int):
        self.head = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.head[a], self.head[b]
            apart = a != b
            a, b = np.maximum(a, b)[apart], np.minimum(a, b)[apart]
            np.minimum.at(self.head, a, b)
            while (self.head != (up := self.head[self.head])).any():
                self.head = up


def trie_links(values: np.ndarray, shared_bits: int, max_bits: int, chunk: int = 1 << 18) -> np.ndarray:
    """Group of each of the sorted distinct ``values`` (uint64), by links between values that share
    their first ``shared_bits`` and differ in at most ``max_bits`` of the rest."""
    groups = _Groups(len(values))
    shift = np.uint64(64 - shared_bits)
    edges = np.flatnonzero(np.diff(values >> shift)) + 1
    start, end = np.concatenate([[0], edges]), np.concatenate([edges, [len(values)]])
    todo = [(63 - shared_bits, np.stack([start, end, start, end, np.zeros_like(start)]))]
    while todo:
        bit, pairs = todo.pop()
        a, a_end, b, b_end, differing = pairs
        pairs = pairs[:, (differing <= max_bits) & (a < a_end) & (b < b_end) & ((a != b) | (a_end - a > 1))]
        if bit < 0:
            groups.link(pairs[0], pairs[2])
            continue
        single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        if single.any():  # nothing left to branch on: compare the rest of the two values at once
            i, j, differing = pairs[0][single], pairs[2][single], pairs[4][single]
            rest = (values[i] ^ values[j]) & np.uint64((1 << (bit + 1)) - 1)
            close = differing + np.bitwise_count(rest) <= max_bits
            groups.link(i[close], j[close])
            pairs = pairs[:, ~single]
        if pairs.shape[1] > chunk:
            half = pairs.shape[1] // 2
            todo += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        if pairs.shape[1]:
            a, a_end, b, b_end, differing = pairs
            one = np.uint64(1) << np.uint64(bit)
            a_mid = np.clip(np.searchsorted(values, (values[a] | one) & ~(one - np.uint64(1))), a, a_end)
            b_mid = np.clip(np.searchsorted(values, (values[b] | one) & ~(one - np.uint64(1))), b, b_end)
            apart = a != b
            todo.append((bit - 1, np.concatenate([
                np.stack([a, a_mid, b, b_mid, differing]),
                np.stack([a_mid, a_end, b_mid, b_end, differing]),
                np.stack([a, a_mid, b_mid, b_end, differing + 1]),
                np.stack([a_mid, a_end, b, b_mid, differing + 1])[:, apart],
            ], axis=1)))
    return groups.head


def near_links(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``max_bits`` of each other."""
    blocks = max_bits + 1
    shared = 64 // blocks
    turned = [F.shiftleft("fingerprint", i * shared).bitwiseOR(F.shiftrightunsigned("fingerprint", 64 - i * shared)) if i else F.col("fingerprint") for i in range(blocks)]
    dealt = fingerprints.select(F.posexplode(F.array(*turned)).alias("turn", "value"))
    dealt = dealt.repartition("turn", F.shiftrightunsigned("value", 64 - shared))

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [(b["turn"].to_numpy(), b["value"].to_numpy()) for b in batches]
        for turn in range(blocks if rows else 0):
            values = np.unique(np.concatenate([v[t == turn] for t, v in rows]).view(np.uint64))
            if len(values):
                heads = trie_links(values, shared, max_bits)
                linked = np.flatnonzero(heads != np.arange(len(values)))
                back = np.uint64(turn * shared)
                plain = (values >> back) | (values << (np.uint64(64) - back)) if turn else values
                yield pd.DataFrame({"a": plain[linked].view(np.int64), "b": plain[heads[linked]].view(np.int64)})

    return dealt.mapInPandas(links, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """doc_id, fingerprint (long) and component_id, the smallest doc_id that links reach, for ``docs`` (doc_id, text).

    Null and empty texts have fingerprint 0 and are linked like any other. Repeated rows are
    returned as often as they occur; rows without a doc_id are grouped but name no component.
    """
    prints = written(docs.select("doc_id", fingerprint(F.col("text"), words).alias("fingerprint")), "simhash")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(near_links(first, max_bits)).select(F.col("USER_ID").alias("fingerprint"), F.col("COMPONENT_ID").alias("head"))
    placed = first.join(groups, "fingerprint", "left").withColumn("head", F.coalesce("head", "fingerprint"))
    smallest = placed.groupBy("head").agg(F.min("first_id").alias("component_id"))
    labels = placed.join(smallest, "head").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")
