"""Document fingerprints from closed syncmers, in built-in functions only.

A text is read as short pieces of words, of up to four characters each. Of all runs of ``K`` pieces,
a *closed syncmer* is one whose smallest inner run of ``S`` pieces, by hash, is its first or its
last. That depends on the run alone and not on what surrounds it, so texts that share a passage
choose the same anchors in it, wherever it stands.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celltrace.llm.common import FIRST_ID, bucket_of, ordered_splits, shuffle_partitions

K, S = 4, 2
#: Hashes in a fingerprint, 8 hexadecimal digits each.
SIZE = 128


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _slice(values: Column, skip: int, drop: int) -> Column:
    """``values`` without its first ``skip`` and last ``drop`` entries."""
    return F.slice(values, skip + 1, F.greatest(F.size(values) - skip - drop, F.lit(0)))


def _anchor_hashes(text: Column) -> Column:
    """Hash of the syncmer that begins at each word, null where a run of ``K`` words is none.

    A text of fewer than ``K`` words is a single anchor, and one without words has none.
    """
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\S{1,4}"), F.lit(0))

    def chosen(inner: Column) -> Column:
        """``inner`` holds the hashes of all runs of S words; K = 2 S, so a run's edges cover it."""
        edges = F.zip_with(_slice(inner, 0, K - S), _slice(inner, K - S, 0), lambda a, b: F.struct(F.least(a, b).alias("edge"), F.xxhash64(a, b).alias("hash")))
        return F.zip_with(edges, _slice(inner, 1, K - S - 1), lambda e, middle: F.when(e["edge"] <= middle, e["hash"]))

    def anchors(hashes: Column) -> Column:
        inner = F.zip_with(_slice(hashes, 0, 1), _slice(hashes, 1, 0), lambda a, b: F.xxhash64(a, b))
        short = F.when(F.size(hashes) > 0, F.array(F.xxhash64(hashes))).otherwise(F.array().cast("array<bigint>"))
        return F.when(F.size(hashes) < K, short).otherwise(_let(inner, chosen))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), anchors)


def anchors(text: Column) -> Column:
    """Array of (word, hash) for the syncmers of a text, ``word`` counting from 0: anchors with
    which shared passages of two texts can be aligned."""
    placed = F.transform(_anchor_hashes(text), lambda h, i: F.when(h.isNotNull(), F.struct(i.alias("word"), h.alias("hash"))))
    return F.array_compact(placed)


def fingerprint(text: Column) -> Column:
    """The smallest distinct anchor hashes of a text as one hexadecimal string; empty without words."""
    short = F.transform(F.array_compact(_anchor_hashes(text)), lambda h: h.bitwiseAND(F.lit(0xFFFFFFFF)))
    return F.array_join(F.transform(F.slice(F.sort_array(F.array_distinct(short)), 1, SIZE), lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share (0 to 1) of anchors that two fingerprinted texts have in common.

    Exact while both texts have at most ``SIZE`` anchors; 1 for two fingerprints without any.
    """

    def hashes(print_: Column) -> Column:
        return F.regexp_extract_all(print_, F.lit(".{8}"), F.lit(0))

    def share(pair: Column) -> Column:
        smallest = F.slice(F.sort_array(F.array_union(pair["a"], pair["b"])), 1, SIZE)
        both = F.size(F.array_intersect(F.array_intersect(pair["a"], pair["b"]), smallest))
        return F.when(F.size(smallest) == 0, 1.0).otherwise(both / F.size(smallest))

    return F.when(a == b, 1.0).otherwise(_let(F.struct(hashes(a).alias("a"), hashes(b).alias("b")), share))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with a struct ``next`` of ``columns`` of the next document in ascending doc_id; after
    the last comes the first.

    Documents are dealt into runs of doc_id, and the first of each run also closes the run before
    it, so no task sees more than a run. A null doc_id comes first; equal ones go by their columns.
    """
    at = F.coalesce("doc_id", F.lit(FIRST_ID))
    splits = ordered_splits(docs.select(at.alias("at")), "at", 4 * shuffle_partitions(docs))
    run, runs = bucket_of(at, splits), max(1, len(splits))
    own = F.struct(run.alias("run"), F.lit(False).alias("closes"))
    before = F.struct(F.pmod(run - 1, F.lit(runs)).alias("run"), F.lit(True).alias("closes"))
    places = F.when(at.isin(splits), F.array(own, before)).otherwise(F.array(own)) if splits else F.array(own)
    order = Window.partitionBy("place.run").orderBy("place.closes", "doc_id", *columns)
    placed = docs.select("*", F.explode(places).alias("place"))
    return placed.withColumn("next", F.lead(F.struct(*columns)).over(order)).where(~F.col("place.closes")).drop("place")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited text, whose last quarter is replaced by the
    beginning of the next document, with the likeness of the document to both.

    ``docs`` has doc_id and text; a null text counts as empty. Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(texts.withColumn("fingerprint", fingerprint(F.col("text"))), ["text", "fingerprint"])
    size = F.char_length("text")
    cut = F.floor(size / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - cut), F.substring("next.text", F.lit(1), cut))
    # A fingerprint is read three times: the array keeps the optimizer from computing it each time.
    rows = rows.select("doc_id", size.cast("long").alias("n_chars"), "fingerprint", F.col("next.fingerprint").alias("next"), F.explode(F.array(edited)).alias("edited"))
    rows = rows.select("*", F.explode(F.array(fingerprint(F.col("edited")))).alias("edited_fingerprint"))
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next")).alias("near_next"),
    )
