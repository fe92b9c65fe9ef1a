"""The text operators over the tables of a source folder: functions of ``(spark, source_dir)``.

Tokenizer files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrace.llm import bpe, fingerprints, language, packing, page_text, quality, simhash, token_files, topk, toxicity, whitening
from celltrace.llm.common import sample_per_class
from celltrace.llm.tokens import read_text
from celltrace.plans.workspace import new_run_dir

#: Closes every document where the tokenizer has no end token of its own in use.
END_ID = 2


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """A stable fold of each document, from its id's decimal text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth row of ``embeddings``."""
    vectors = read(spark, source_dir, "embeddings").select(F.col("vec_id").alias("id"), topk.quantized(F.col("embedding")).alias("vector"))
    return topk.top_k(vectors, vectors.where(F.col("id") % 50 == 0), k=5)


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with likenesses."""
    return fingerprints.edited_fingerprints(read(spark, source_dir, "documents"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens; one row per piece."""
    docs = read(spark, source_dir, "documents")
    return packing.pack(docs, read_text(tokenizer_file("word_bpe_49k.json")), END_ID).drop("ids")


def byte_pair_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's byte-pair ids and of the bytes they decode to."""
    code = bpe.encoded(F.col("text"), read_text(tokenizer_file("byte_bpe_50k.tiktoken"))).alias("code")
    docs = read(spark, source_dir, "documents").select("doc_id", code)
    return docs.select(
        "doc_id", (F.octet_length("code.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("code.ids", 256).alias("ids_sha256"), F.sha2("code.decoded", 256).alias("decoded_sha256"),
    )


def token_file_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents written as bit-packed token files and read back: place, length and checksum."""
    path = new_run_dir(spark, "token-files")
    tokenizer = read_text(tokenizer_file("byte_bpe_50k.json"))
    token_files.write_token_files(read(spark, source_dir, "documents"), path, tokenizer, vocabulary=50_257, end_id=END_ID)
    docs = token_files.read_token_files(spark, path)
    return docs.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def _labelled(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int) -> DataFrame:
    """Texts of about ``rows_per_class`` labelled documents of each class.

    They are chosen from the labels alone and sent to the texts, so no text is shuffled to learn from it.
    """
    chosen = sample_per_class(labels.select("doc_id", label), label, "doc_id", rows_per_class)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def _quality_model(docs: DataFrame, labels: DataFrame) -> quality.RuleModel:
    labels = labels.where(fold(3) != 1).withColumnRenamed("quality", "label")
    return quality.fit(_labelled(docs, labels, "label", 5000), rows_per_class=5000)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document; a third of the labels is held out from learning."""
    docs = read(spark, source_dir, "documents")
    score = _quality_model(docs, read(spark, source_dir, "labels")).score(F.col("text"))
    scored = docs.select("doc_id", (fold(3) == 1).alias("held_out"), F.explode(F.array(score)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability of each kind of abuse and of toxicity for every document."""
    docs = read(spark, source_dir, "documents")
    labelled = _labelled(docs, read(spark, source_dir, "labels"), "toxic", 3000)
    chain = toxicity.fit(toxicity.with_kinds(labelled), [*toxicity.KINDS, "toxic"], rows_per_class=3000)
    scored = chain.transform(docs, ["doc_id"])
    return scored.withColumnRenamed("toxic", "toxicity").withColumn("toxic", (F.col("toxicity") >= 0.5).cast("int"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    found = simhash.near_duplicates(read(spark, source_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def _language_models(docs: DataFrame) -> language.PieceModels:
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        return language.fit(docs.where(fold(4) != 2), f.read())


def document_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from learning."""
    docs = read(spark, source_dir, "documents")
    found = language.language(F.col("text"), _language_models(docs)).alias("found")
    return docs.select("doc_id", (fold(4) == 2).alias("held_out"), found).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first eight whitened components of every row of ``embeddings``, one row for each component."""
    shifted = F.transform(topk.quantized(F.col("embedding"), 1024), lambda x: x + 100_000)
    rows, fit = whitening.whiten(read(spark, source_dir, "embeddings").select(F.col("vec_id").alias("id"), shifted.alias("vector")))
    sums = F.array(*[F.lit(s) for s in fit.sums]).cast("array<bigint>")
    gaps = F.zip_with("vector", sums, lambda x, s: (x * fit.n - s).cast("decimal(19,0)"))
    deviation = F.aggregate(gaps, F.lit(0).cast("decimal(38,0)"), lambda total, gap: (total + gap * gap).cast("decimal(38,0)"))
    explained = F.array(*[F.lit(v / fit.total) for v in fit.variances]).cast("array<double>")
    rows = rows.select(F.col("id").alias("vec_id"), deviation.try_cast("bigint").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(fit.identity_error).alias("identity_error"),
    )


def main_page_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = page_text.page_text(read(spark, source_dir, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
