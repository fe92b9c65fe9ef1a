"""Token ids of a corpus as bit-packed blocks, in document order, with random access.

The files are Parquet tables of blocks, so Spark's writers commit them on any storage and a lost
executor leaves no half-written file. Every id takes as few bits as the vocabulary needs. A block
holds whole documents: ``doc_ids``, ``ends`` (ids up to the end of each document within the block)
and the ``packed`` ids, from which any range is unpacked with numpy without touching the rest.
``shard`` and ``block`` give the order; ``first_token`` counts the shard's ids before the block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrace.llm.tokens import library_encoder

BLOCK_SCHEMA = (
    "shard int, block int, first_token long, first_doc long, last_doc long, "
    "doc_ids array<long>, ends array<long>, width int, packed binary"
)


def bit_width(vocabulary: int) -> int:
    """Fewest bits that hold every id below ``vocabulary``."""
    return max(1, int(vocabulary - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """Ids side by side, ``width`` bits each, lowest bit first."""
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    bits = (ids.astype(np.uint64)[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    return np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a packed block, reading only the bytes that hold them."""
    if width in (8, 16, 32):
        size = width // 8
        return np.frombuffer(packed, f"<u{size}", stop - start, start * size).astype("<u4")
    first = start * width // 8
    raw = np.frombuffer(packed, np.uint8, (stop * width + 7) // 8 - first, first)
    raw = np.concatenate([raw, np.zeros(8, np.uint8)]).astype(np.uint64)
    bit = np.arange(start, stop, dtype=np.int64) * width - first * 8
    at = bit >> 3
    window = sum(raw[at + k] << np.uint64(8 * k) for k in range(5))
    return ((window >> (bit & 7).astype(np.uint64)) & np.uint64((1 << width) - 1)).astype("<u4")


def write_token_files(
    docs: DataFrame, path: str, tokenizer_json: str, vocabulary: int, end_id: int, block_tokens: int = 1 << 16
) -> None:
    """Tokenize ``docs`` (doc_id, text) and write them to ``path`` in ascending doc_id order.

    ``end_id`` closes every document; a null text is empty, rows without a doc_id come first, and
    rows that share one stay separate documents, ordered by text. A block ends with the document
    that fills it. An empty table gives an empty table of blocks.
    """
    width = bit_width(vocabulary)

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = library_encoder(tokenizer_json), np.array([end_id], "<u4")
        shard, block, before = TaskContext.get().partitionId(), 0, 0
        doc_ids: list = []
        ids: list[np.ndarray] = []
        held = 0

        def row() -> pd.DataFrame:
            ends = np.cumsum([len(x) for x in ids])
            known = [d for d in doc_ids if d is not None]
            return pd.DataFrame([{
                "shard": shard, "block": block, "first_token": before, "first_doc": known[0] if known else None,
                "last_doc": known[-1] if known else None, "doc_ids": doc_ids, "ends": ends, "width": width,
                "packed": pack(np.concatenate(ids), width),
            }])

        for batch in batches:
            for doc_id, text_ids in zip(batch["key"], encoder.all_ids(batch["text"]), strict=True):
                doc_ids.append(int(doc_id) if doc_id else None)
                ids.append(np.concatenate([text_ids, end]))
                held += len(ids[-1])
                if held >= block_tokens:
                    yield row()
                    doc_ids, ids, block, before, held = [], [], block + 1, before + held, 0
        if ids:
            yield row()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text")
    # The id travels as text: a null would turn a pandas column of integers into floats.
    keyed = ordered.select(F.col("doc_id").cast("string").alias("key"), "text")
    keyed.mapInPandas(blocks, BLOCK_SCHEMA).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str, first_doc: int | None = None, last_doc: int | None = None) -> DataFrame:
    """Documents of written token files: doc_id, start (ids of all documents before it), n_tokens, ids.

    With ``first_doc`` or ``last_doc``, only blocks that can hold such documents are read.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row per written file reaches the driver.
    totals = blocks.groupBy("shard").agg(F.max_by(F.col("first_token") + F.element_at("ends", -1), "block")).collect()
    starts, so_far = {}, 0
    for shard, tokens in sorted(map(tuple, totals)):
        starts[shard] = so_far
        so_far += tokens
    if first_doc is not None:
        blocks = blocks.where(F.col("last_doc") >= first_doc)
    if last_doc is not None:
        blocks = blocks.where(F.col("first_doc") <= last_doc)

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                ends = np.asarray(b.ends)
                begins = np.concatenate([[0], ends[:-1]])
                yield pd.DataFrame({
                    "doc_id": pd.array([None if d is None or d != d else int(d) for d in b.doc_ids], "Int64"),
                    "start": starts[b.shard] + b.first_token + begins,
                    "n_tokens": ends - begins,
                    "ids": [unpack(b.packed, b.width, i, j).tobytes() for i, j in zip(begins, ends, strict=True)],
                })

    out = blocks.mapInPandas(documents, "doc_id long, start long, n_tokens long, ids binary")
    if first_doc is not None:
        out = out.where(F.col("doc_id") >= first_doc)
    return out if last_doc is None else out.where(F.col("doc_id") <= last_doc)

