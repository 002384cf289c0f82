"""A quality classifier made of rules: tree paths over text statistics, weighted by a lasso.

1. Every text is described by a few statistics, computed as column expressions.
2. A small forest is grown on labelled documents.  Each path from a root to a node is a rule: a
   conjunction of bounds on statistics.
3. A logistic regression with an L1 penalty weighs the rules; most weights become zero.
4. The remaining rules are compiled into one column expression, so scoring runs without Python and
   without the models' own code.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.graphs import checkpointed

#: At most about so many labelled documents are used to fit; a larger set is sampled by id.
FIT_DOCUMENTS = 50_000
#: Fitting passes over these few rows more than a hundred times, so they lie in few partitions.
FIT_PARTITIONS = 8
TREES, DEPTH = 12, 4
PENALTY = 0.001


def _count(text: Column, part: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(part), F.lit("")))


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text without nulls; those of an empty text are 0."""
    chars, words = F.length(text), F.regexp_count(text, F.lit(r"\S++"))
    share = lambda n, of: F.coalesce(F.try_divide(n, of), F.lit(0.0)).cast("double")
    return {
        "words": words.cast("double"),
        "word_length": share(chars, words),
        "short_words": share(F.regexp_count(text, F.lit(r"(?<!\S)\S{1,3}(?!\S)")), words),
        "capital_words": share(F.regexp_count(text, F.lit(r"(?<!\S)\p{Lu}{2,}")), words),
        "repeated_words": share(F.regexp_count(text, F.lit(r"(?<!\S)(\S++)\s(?=\1(?!\S))")), words),
        "symbols": share(F.regexp_count(text, F.lit(r"[#$%&*=~^<>{}\[\]_\\]")), words),
        "bars": share(_count(text, "|"), words),
        "exclamations": share(_count(text, "!"), words),
        "stops": share(F.regexp_count(text, F.lit(r"[.?]")), words),
        "digits": share(F.regexp_count(text, F.lit("[0-9]")), chars),
        "lines": share(_count(text, "\n"), words),
    }


#: The statistics' names, in the order of the forest's features.
STATISTICS = (
    "words", "word_length", "short_words", "capital_words", "repeated_words", "symbols", "bars", "exclamations",
    "stops", "digits", "lines")


@dataclass(frozen=True)
class Rule:
    """Holds where every statistic lies in its range: above ``low`` and at most ``high``."""

    ranges: tuple[tuple[str, float, float], ...]

    def holds(self) -> Column:
        column = F.lit(True)
        for name, low, high in self.ranges:
            if low > -math.inf:
                column = column & (F.col(name) > low)
            if high < math.inf:
                column = column & (F.col(name) <= high)
        return column


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; the score is the logistic function of the weights of those that hold."""

    intercept: float
    weights: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        """The probability of label 1 over columns named as in STATISTICS."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights:
            total = total + F.when(rule.holds(), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _paths(node, ranges: dict[str, tuple[float, float]]) -> list[Rule]:
    """The rules of all nodes below a tree node of Spark's forest."""
    if node.subtreeDepth() == 0:
        return []
    name, threshold = STATISTICS[node.split().featureIndex()], node.split().threshold()
    low, high = ranges.get(name, (-math.inf, math.inf))
    found = []
    for child, bounds in ((node.leftChild(), (low, min(high, threshold))), (node.rightChild(), (max(low, threshold), high))):
        inner = {**ranges, name: bounds}
        found += [Rule(tuple((k, *v) for k, v in sorted(inner.items()))), *_paths(child, inner)]
    return found


def fit_rules(labelled: DataFrame, label: str = "label", seed: int = 7) -> RuleEnsemble:
    """Learn rules from rows with the statistics and a 0/1 ``label``.

    Without rows of both labels there is nothing to learn: every score is then the share of label 1,
    or 0.5 without any rows.
    """
    counts = {r[0]: r[1] for r in labelled.groupBy(label).count().collect()}
    if len(counts) < 2:
        return RuleEnsemble({0: -5.0, 1: 5.0}.get(next(iter(counts), None), 0.0), ())
    vectors = checkpointed(VectorAssembler(inputCols=list(STATISTICS), outputCol="features")
                           .transform(labelled).select(F.col(label).cast("double").alias("label"), *STATISTICS, "features")
                           .repartition(FIT_PARTITIONS))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, maxBins=64, minInstancesPerNode=5, seed=seed,
                                    featureSubsetStrategy="0.6").fit(vectors)
    rules = sorted({rule for tree in forest.trees for rule in _paths(tree._call_java("rootNode"), {})},
                   key=lambda rule: rule.ranges)
    held = vectors.select("label", F.array(*[rule.holds().cast("double") for rule in rules]).alias("held"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=60).fit(
        checkpointed(held.select("label", array_to_vector("held").alias("features"))))
    return RuleEnsemble(lasso.intercept, tuple(
        (rule, float(w)) for rule, w in zip(rules, lasso.coefficients.toArray(), strict=True) if w))


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) for each row of ``documents`` (doc_id, text), 0 to 1, higher for better texts.

    ``labels`` (doc_id, quality) teaches the rules; rows without a label of 0 or 1, or whose document
    is missing, teach nothing.  Only the text counts: no other column has a part in a score.  A null
    text counts as empty; rows without a doc_id are scored too.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    described = checkpointed(documents.select("doc_id", text.alias("text")).select(
        "doc_id", *[column.alias(name) for name, column in text_statistics(F.col("text")).items()]))
    known = labels.where("quality IN (0, 1)").select("doc_id", F.col("quality").alias("label"))
    share = FIT_DOCUMENTS / max(FIT_DOCUMENTS, known.count())
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    model = fit_rules(described.join(known, "doc_id"))
    return described.select("doc_id", model.score().alias("score"))
