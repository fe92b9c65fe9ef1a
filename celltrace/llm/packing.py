"""Packing of documents into fixed-length training sequences along a space-filling curve.

Each document's token counts, hashed to a fixed number of buckets, are projected to four
dimensions; the Hilbert key of that point puts similar documents next to each other. Documents are
laid end to end in key order and the line is cut every ``length`` tokens, so every sequence but
the last is full and holds neighbours on the curve.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltrace.llm.common import bucket_of, ordered_splits, shuffle_partitions, written
from celltrace.llm.tokens import library_encoder

DIMENSIONS, BITS, BUCKETS = 4, 10, 1024
PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of points with integer coordinates below ``2**bits``
    (Skilling, "Programming the Hilbert curve", 2004), for all rows at once."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        q = 1 << level
        low = q - 1
        for i in range(n):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip = np.where((x[n - 1] & (1 << level)) != 0, flip ^ ((1 << level) - 1), flip)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> level) & 1)
    return key


def curve_keys(token_ids: list[np.ndarray]) -> np.ndarray:
    """Hilbert key of each document's hashed and projected token counts."""
    axes = np.random.default_rng(7).standard_normal((BUCKETS, DIMENSIONS))
    counts = np.stack([np.bincount((i.astype(np.uint64) * 2654435761 >> 12) % BUCKETS, minlength=BUCKETS) for i in token_ids])
    vectors = np.sqrt(counts)
    points = vectors @ axes / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    return hilbert_keys((2**BITS - 1) / (1 + np.exp(-1.7 * points)), BITS)


def tokenized(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """doc_id, place (key along the curve, then a hash that spreads equal documents), n_tokens and ids."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = library_encoder(tokenizer_json, keeps_spaces=False), np.array([end_id], "<u4")
        for batch in batches:
            if len(batch):
                ids = [np.concatenate([i, end]) for i in encoder.all_ids(batch["text"])]
                yield pd.DataFrame({
                    "key": batch["key"], "curve": curve_keys(ids), "n_tokens": [len(i) for i in ids],
                    "ids": [(i.astype("<u2") if i.max() < 1 << 16 else i).tobytes() for i in ids],
                })

    # The id travels as text: a null would turn a pandas column of integers into floats.
    keyed = docs.select(F.col("doc_id").cast("string").alias("key"), "text")
    out = keyed.mapInPandas(encode, "key string, curve long, n_tokens long, ids binary")
    spread = F.pmod(F.xxhash64("key", "n_tokens"), F.lit(1 << 22))
    return out.select(F.col("key").cast("long").alias("doc_id"), (F.col("curve") * (1 << 22) + spread).alias("place"), "n_tokens", "ids")


def pack(docs: DataFrame, tokenizer_json: str, end_id: int, length: int = 4096) -> DataFrame:
    """Cut ``docs`` (doc_id, text) into pieces and lay them in sequences of ``length`` tokens.

    One row per piece: where it starts in its document, where it lies in its sequence, and its ids
    (little-endian 32-bit). ``end_id`` closes every document, so an empty or null text is one token.
    Repeated rows are packed as often as they occur; a null doc_id is kept. Only the last sequence
    can be shorter than ``length``.
    """
    tokens = written(tokenized(docs, tokenizer_json, end_id), "packing")
    splits = ordered_splits(tokens, "place", 4 * shuffle_partitions(tokens))
    tokens = tokens.withColumn("bucket", bucket_of(F.col("place"), splits))
    # One total per bucket reaches the driver; the number of buckets is fixed above.
    totals = dict(map(tuple, tokens.groupBy("bucket").agg(F.sum("n_tokens")).collect()))
    begins = dict(zip(sorted(totals), np.cumsum([0] + [totals[b] for b in sorted(totals)]).tolist(), strict=False))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bucket, at = None, 0
        for batch in batches:
            rows = []
            for doc_id, n, ids, b in zip(batch["key"], batch["n_tokens"], batch["ids"], batch["bucket"], strict=True):
                if b != bucket:
                    bucket, at = b, begins[b]
                ids = np.frombuffer(ids, f"<u{len(ids) // n}").astype("<u4")
                start = 0
                while start < n:
                    size = min(n - start, length - at % length)
                    piece = ids[start : start + size].tobytes()
                    rows.append((doc_id, start, size, zlib.crc32(piece), n, at // length, at % length, piece))
                    start, at = start + size, at + size
            yield pd.DataFrame(rows, columns=["key", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])

    keyed = tokens.select(F.col("doc_id").cast("string").alias("key"), "place", "n_tokens", "ids", "bucket")
    in_order = keyed.repartition("bucket").sortWithinPartitions("bucket", "place", "key", "ids")
    pieces = in_order.mapInPandas(cut, PIECE_SCHEMA.replace("doc_id long", "key string"))
    return pieces.select(F.col("key").cast("long").alias("doc_id"), *pieces.columns[1:])
