"""A quality classifier made of a few weighted rules.

Shallow trees are grown over statistics of labelled texts. Every path from a
root becomes a rule, a conjunction such as "many symbols and few blanks". A
logistic regression with a lasso penalty then weighs the rules and leaves most
of them out. The rules that stay are compiled into one Spark column expression,
so scoring needs no model at all.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log
from operator import add, and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.stored import stored

# Labelled texts that the rules are learnt from, at most.
TRAINING_ROWS = 20_000
TREES = 12
DEPTH = 3
LASSO = 0.0005

# Shares of a text's characters by kind.
KINDS = {
    "symbols": r"[$%&*#|^~=<>{}\[\]\\_+@]+",
    "capitals": r"\p{Lu}+",
    "marks": r"[!?]+",
    "digits": r"[0-9]+",
    "stops": r"[.,;:]+",
}


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text by name; all 0 for an empty or null one."""
    text = F.coalesce(text, F.lit(""))
    chars, words = F.length(text), F.regexp_count(text, F.lit(r"\S+"))
    per = lambda part, whole: F.when(whole > 0, part / whole).otherwise(0.0)
    return {
        "chars": F.log1p(chars),
        "word_length": per(chars, words),
        "repeats": per(F.regexp_count(text, F.lit(r"(?<!\S)(\S+)\s\1(?!\S)")), words),
        **{name: per(chars - F.length(F.regexp_replace(text, pattern, "")), chars) for name, pattern in KINDS.items()},
    }


@dataclass(frozen=True)
class Rule:
    """Conditions that must all hold: (statistic, whether above, threshold)."""

    conditions: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        return reduce(and_, [F.col(name) > at if above else F.col(name) <= at for name, above, at in self.conditions])


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; ``score`` is the probability that a text is good."""

    base: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """The score as an expression over the statistics' columns."""
        terms = [F.when(rule.column(), weight).otherwise(0.0) for rule, weight in self.weights.items()]
        return 1 / (1 + F.exp(-reduce(add, terms, F.lit(self.base))))


def tree_rules(node, names: list[str], path: tuple = ()) -> set[Rule]:
    """The rule of every path from the root of a fitted tree."""
    rules = {Rule(path)} if path else set()
    if node.subtreeDepth() > 0:
        split = node.split()
        name, at = names[split.featureIndex()], split.threshold()
        rules |= tree_rules(node.leftChild(), names, (*path, (name, False, at)))
        rules |= tree_rules(node.rightChild(), names, (*path, (name, True, at)))
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, label: str = "quality", training_rows: int = TRAINING_ROWS) -> RuleEnsemble:
    """Learn from the texts of ``docs`` whose ``doc_id`` has a label of 0 or 1.

    At most ``training_rows`` labelled ids are used, picked by a hash. Labels
    that are null, or differ for one id, are left out. If only one label is
    there, or too few texts to find a rule, all texts get one probability.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.min(label).alias("good"), F.max(label).alias("other"))
    chosen = known.where("good = other").orderBy(F.xxhash64("doc_id")).limit(training_rows).select("doc_id", F.col("good").cast("double"))
    statistics = text_statistics(F.col("text"))
    names = list(statistics)
    # The chosen labels are few by their parameter, so they go to the texts.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("good", *[c.alias(n) for n, c in statistics.items()])
    rows = stored(rows, "statistics").coalesce(4)
    count, good = rows.agg(F.count("*"), F.coalesce(F.sum("good"), F.lit(0.0))).first()
    if good in (0, count):
        return RuleEnsemble(30.0 if good or not count else -30.0, {})
    rows = VectorAssembler(inputCols=names, outputCol="statistics").transform(rows)
    forest = RandomForestClassifier(
        featuresCol="statistics", labelCol="good", numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="0.6", minInstancesPerNode=5, seed=1
    ).fit(rows)
    rules = sorted(set().union(*[tree_rules(tree._java_obj.rootNode(), names) for tree in forest.trees]), key=lambda rule: rule.conditions)
    if not rules:
        return RuleEnsemble(log(good / (count - good)), {})
    holds = rows.select("good", F.array(*[rule.column().cast("double") for rule in rules]).alias("holds"))
    holds = holds.select("good", array_to_vector("holds").alias("holds"))
    lasso = LogisticRegression(featuresCol="holds", labelCol="good", elasticNetParam=1.0, regParam=LASSO, maxIter=60, standardization=False).fit(holds)
    weights = {rule: float(w) for rule, w in zip(rules, lasso.coefficients) if w}
    return RuleEnsemble(float(lasso.intercept), weights)


def score_quality(docs: DataFrame, model: RuleEnsemble, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` and each text's ``score`` from 0 to 1.
    Null texts count as empty; nothing but the text decides."""
    statistics = text_statistics(F.col("_text"))
    kept = F.struct(*[F.col(f"`{name}`") for name in keep]).alias("_kept")
    # A one-row inline keeps later filters from copying the statistics into
    # every rule that they mention.
    once = F.inline(F.array(F.struct(*[c.alias(n) for n, c in statistics.items()])))
    rows = docs.select(kept, F.col("text").alias("_text")).select("_kept", once)
    return rows.select("_kept", model.score().alias("_score")).select("_kept.*", F.col("_score").alias("score"))
