"""Quality scores from a sparse ensemble of rules.

Trees are grown over plain statistics of a text. Each path from a root becomes a rule, a
conjunction of thresholds; a logistic regression with an L1 penalty keeps the few rules that
matter. The rules and weights are then compiled into one Spark column expression, so scoring a
corpus needs no model object and no Python.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltrace.llm.common import sample_per_class

Rule = tuple[tuple[int, bool, float], ...]
"""Conditions (statistic, is at most, threshold), all of which must hold."""

_SPLIT = re.compile(r"(If|Else) \(feature (\d+) (<=|>) ([-\d.eE]+)\)")


def statistics(text: Column) -> Column:
    """Array of the statistics that rules are made of; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    size = F.greatest(F.char_length(text), F.lit(1))
    words = F.greatest(F.regexp_count(text, F.lit(r"\S+")), F.lit(1))

    def share(pattern: str, of: Column = size) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / of

    def distinct(separator: str) -> Column:
        parts = F.split(text, separator)
        return F.size(F.array_distinct(parts)) / F.size(parts)

    return F.array(
        F.log(size.cast("double")),
        size / words,
        share(r"\p{Lu}"),
        share(r"\p{N}"),
        share(r"[^\p{L}\p{N}\s]"),
        share(r"([^\p{L}\p{N}\s])\1+", words),
        share(r"(?:^|\s)[^\p{L}\p{N}\s]+(?=\s|$)", words),
        share(r"[.!?](?=\s|$)", words),
        distinct(" "),
        distinct("\n"),
    )


@dataclass
class RuleModel:
    """Rules with their weights and the intercept of the log odds."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, text: Column) -> Column:
        """Probability (0 to 1) that a text is of good quality, as a column expression."""
        return F.element_at(F.transform(F.array(statistics(text)), self._probability), 1)

    def _probability(self, stats: Column) -> Column:
        odds = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            odds = odds + F.when(_holds(stats, rule), F.lit(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def _holds(stats: Column, rule: Rule) -> Column:
    holds = F.lit(True)
    for i, at_most, threshold in rule:
        holds = holds & (stats[i] <= threshold if at_most else stats[i] > threshold)
    return holds


def tree_rules(description: str) -> list[Rule]:
    """Every distinct path that begins at a root, from the printed form of a tree ensemble."""
    rules, path = {}, []
    for line in description.splitlines():
        if match := _SPLIT.search(line):
            depth = len(line) - len(line.lstrip())
            path = [p for p in path if p[0] < depth]
            path.append((depth, (int(match[2]), match[3] == "<=", float(match[4]))))
            rules[tuple(condition for _, condition in path)] = None
        elif "Tree" in line:
            path = []
    return list(rules)


def fit(labelled: DataFrame, rows_per_class: int = 5000, trees: int = 20, depth: int = 3, penalty: float = 0.002) -> RuleModel:
    """Fit rules on ``labelled`` (doc_id, text, label: 1 for good quality, 0 for bad).

    About ``rows_per_class`` documents of each label are read, chosen by a hash of doc_id; only
    their statistics reach the driver. With one label only, every text gets that label's score,
    and without any label 0.5.
    """
    spark = labelled.sparkSession
    sample = sample_per_class(labelled, "label", "doc_id", rows_per_class)
    rows = sample.select(F.col("label").cast("double").alias("label"), statistics(F.col("text")).alias("stats")).toPandas()
    if rows["label"].nunique() < 2:
        return RuleModel(0.0 if rows.empty else math.copysign(5.0, rows["label"].iloc[0] - 0.5), {})
    data = spark.createDataFrame(pd.DataFrame({"label": rows["label"], "stats": rows["stats"].map(list)})).coalesce(2)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featuresCol="features")
    rules = tree_rules(forest.fit(data.withColumn("features", array_to_vector("stats"))).toDebugString)
    matrix = pd.DataFrame({
        "label": rows["label"],
        "rules": [[float(all((s[i] <= t) == low for i, low, t in rule)) for rule in rules] for s in rows["stats"]],
    })
    train = spark.createDataFrame(matrix).coalesce(2).withColumn("features", array_to_vector("rules")).cache()
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=50).fit(train)
    train.unpersist()
    weights = {rule: float(w) for rule, w in zip(rules, lasso.coefficients, strict=True) if w}
    return RuleModel(lasso.intercept, weights)
