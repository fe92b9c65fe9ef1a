"""Toxicity by a chain of linear classifiers.

Categories are predicted one after another. Each model sees which frequent words and shared stems a
text holds and the probabilities of all earlier categories. For training, those probabilities come from models
that have not seen the row (out of fold), so later links learn from what they will meet in use.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltrace.llm.common import sample_per_class, written

#: Words that name a kind of abuse. A document marked toxic belongs to each kind whose words it holds.
KINDS = {
    "insult": ["clown", "dumb", "fool", "idiot", "loser", "moron", "stupid"],
    "contempt": ["disgusting", "filth", "pathetic", "scum", "trash", "vermin", "worthless"],
}

#: Letters of a stem. Cutting words there joins most inflected and compound forms, in many languages.
STEM = 5


def words(text: Column) -> Column:
    """Distinct lower-case words of a text; none for null."""
    return F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+"), F.lit(0)))


def terms(text: Column) -> Column:
    """Distinct words of a text, and with a hyphen each stem that two or more of them share.

    Languages that inflect or compound freely spell one abusive stem in ever new words.
    """

    def shared(stems: Column) -> Column:
        repeated = F.filter(stems, lambda stem, i: stem == F.get(stems, i - 1))
        return F.transform(F.array_distinct(repeated), lambda stem: F.concat(stem, F.lit("-")))

    def with_stems(found: Column) -> Column:
        stems = F.transform(F.filter(found, lambda w: F.char_length(w) >= STEM), lambda w: F.substring(w, 1, STEM))
        return F.concat(found, F.flatten(F.transform(F.array(F.sort_array(stems)), shared)))

    return F.element_at(F.transform(F.array(words(text)), with_stems), 1)


def with_kinds(labelled: DataFrame, kinds: dict[str, list[str]] = KINDS) -> DataFrame:
    """Add a 0/1 column for each kind to ``labelled`` (text, toxic), from the label and the kind's words."""
    found = words(F.col("text"))
    return labelled.withColumns({
        k: (F.arrays_overlap(found, F.array(*map(F.lit, v))) & (F.col("toxic") == 1)).cast("int") for k, v in kinds.items()
    })


@dataclass
class Chain:
    """``links`` in order: a category and its model, or its constant probability if it had one class only."""

    vocabulary: CountVectorizerModel | None
    links: list[tuple[str, LogisticRegressionModel | float]]

    def transform(self, docs: DataFrame, keep: list[str]) -> DataFrame:
        """Columns ``keep`` of ``docs`` and each category's probability, over whole texts."""
        rows = docs.select(F.struct(*keep).alias("kept"), terms(F.col("text")).alias("terms"))
        if self.vocabulary:
            rows = self.vocabulary.transform(rows)
        earlier: list[str] = []
        for category, model in self.links:
            rows = _predict(rows, model, earlier, category)
            earlier.append(category)
        return rows.select("kept.*", *earlier)


def _features(rows: DataFrame, earlier: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=["counts", *earlier], outputCol="features").transform(rows)


def _predict(rows: DataFrame, model: LogisticRegressionModel | float, earlier: list[str], category: str) -> DataFrame:
    if isinstance(model, float):
        return rows.withColumn(category, F.lit(model))
    scored = model.transform(_features(rows, earlier))
    return scored.withColumn(category, vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


def fit(
    labelled: DataFrame, categories: list[str], rows_per_class: int = 3000, folds: int = 3, vocabulary: int = 10_000, penalty: float = 0.0005
) -> Chain:
    """Fit a chain on ``labelled`` (doc_id, text and a 0/1 column for each category, in chain order).

    About ``rows_per_class`` documents of each value of the last category are read, chosen by a
    hash of doc_id. ``vocabulary`` bounds the number of terms that models see; the most frequent
    stay. A category with one value only gets that value as its probability; without any word to
    learn from, all get 0.
    """
    sample = sample_per_class(labelled, categories[-1], "doc_id", rows_per_class)
    fold = F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(folds)).alias("fold")
    rows = written(sample.select(fold, terms(F.col("text")).alias("terms"), *categories), "toxicity-sample").coalesce(4)
    if rows.where(F.size("terms") > 0).isEmpty():
        return Chain(None, [(c, 0.0) for c in categories])
    counter = CountVectorizer(inputCol="terms", outputCol="counts", vocabSize=vocabulary, binary=True).fit(rows)
    rows = counter.transform(rows).drop("terms")

    links: list[tuple[str, LogisticRegressionModel | float]] = []
    earlier: list[str] = []
    for category in categories:
        rows = rows.cache()
        # One row per fold reaches the driver.
        seen = rows.groupBy("fold").agg(F.min(category), F.max(category)).collect()

        def model(left_out: int | None, rows=rows, category=category, seen=seen) -> LogisticRegressionModel | float:
            values = {v for k, *ends in seen if k != left_out for v in ends if v is not None}
            if len(values) < 2:
                return float(max(values, default=0))
            part = rows if left_out is None else rows.where(F.col("fold") != left_out)
            regression = LogisticRegression(labelCol=category, elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=30)
            return regression.fit(_features(part, earlier))

        last = category == categories[-1]
        # The models of a category don't need each other, and each is a long row of short jobs.
        with ThreadPool(folds + 1) as pool:
            final, *without = pool.map(inheritable_thread_target(labelled.sparkSession)(model), [None] if last else [None, *range(folds)])
        links.append((category, final))
        if not last:
            target = f"{category}_label"
            labels = rows.withColumnRenamed(category, target)
            parts = [_predict(labels.where(F.col("fold") == k), m, earlier, category) for k, m in enumerate(without)]
            rows = reduce(DataFrame.unionByName, parts)
            earlier.append(category)
    return Chain(counter, links)
