"""An interpretable quality classifier based on RuleFit (Friedman and Popescu, 2008).

Every decision path in a small random forest trained on text statistics is a candidate rule. Lasso
logistic regression gives most candidates zero weight, and the rest are compiled into one column
expression, so scoring needs no model object on the executors.
"""

import json
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, avg, col, count, count_if, expr, lit, xxhash64

from riskloom.functions.expressions import array_of, binary_flag, literal, row_sum
from riskloom.llm.documents import is_sample_candidate, pack_row, unpack_row
from riskloom.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from riskloom.sources import files
from riskloom.sources.scratch import create_scratch_folder, scratch_scope

QUALITY_THRESHOLD = 0.3


@dataclass(frozen=True)
class RuleSettings:
    """Training settings. ``max_training_rows`` caps the hash-based sample of labelled documents."""

    max_training_rows: int = 20_000
    n_trees: int = 24
    max_conditions: int = 3
    min_rule_rows: int = 2
    lasso_penalty: float = 0.001
    max_iterations: int = 50
    seed: int = 42


class Condition(NamedTuple):
    """A predicate comparing a statistic with a threshold using ``<=`` or ``>``."""

    statistic: str
    comparison: str
    threshold: float


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as the intercept plus the weights of matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def probability(self) -> Column:
        """Return the probability of good quality as an expression over the ``statistics`` column."""
        terms = [
            f"IF({_rule_to_sql(rule)}, {literal(w)}, 0D)"
            for rule, w in self.weights.items()
        ]
        return expr(f"1 / (1 + exp(-{row_sum([literal(self.intercept), *terms])}))")

    def to_json(self) -> str:
        """Serialise the model to human-readable JSON that ``from_json`` can load."""
        return json.dumps(
            {"intercept": self.intercept, "rules": list(self.weights.items())}
        )

    @classmethod
    def from_json(cls, text: str) -> "RuleEnsemble":
        """Deserialise a model from the output of ``to_json``."""
        payload = json.loads(text)
        weights = {
            tuple(map(Condition._make, rule)): weight
            for rule, weight in payload["rules"]
        }
        return cls(payload["intercept"], weights)


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add ``statistics``, the classifier's only input. Null and empty texts get zeros."""
    return docs.withColumn("statistics", compute_text_statistics())


def fit_rule_ensemble(
    docs_with_stats: DataFrame,
    labels: DataFrame,
    settings: RuleSettings = RuleSettings(),
) -> RuleEnsemble:
    """Fit a rule ensemble on the documents whose ``quality`` in ``labels`` is 0 or 1.

    Null labels and ids with conflicting labels are ignored. Unless both classes are present, the
    model has no rules and predicts the smoothed positive rate, which is 0.5 if there are no labels.
    """
    sample = _build_training_sample(docs_with_stats, labels, settings).persist()
    try:
        n_rows, n_positive = sample.agg(count("*"), count_if(col("label") == 1)).first()
        rules = (
            _extract_candidate_rules(sample, settings)
            if 0 < n_positive < n_rows
            else []
        )
        if not rules:
            return RuleEnsemble(
                math.log((n_positive + 1) / (n_rows - n_positive + 1)), {}
            )
        return _fit_rule_weights(rules, sample, settings)
    finally:
        sample.unpersist()


def score_quality(
    docs_with_stats: DataFrame,
    model: RuleEnsemble,
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Add ``score`` (0 to 1, never null) and ``predicted`` (1 if ``score >= threshold``, else 0)."""
    scored = pack_row(docs_with_stats, score=model.probability())
    predicted = (col("score") >= threshold).cast("int")
    return unpack_row(scored, {"score": col("score"), "predicted": predicted})


def _build_training_sample(
    docs_with_stats: DataFrame, labels: DataFrame, settings: RuleSettings
) -> DataFrame:
    """Return a size-limited sample, ordered by row content so that the forest is reproducible."""
    consistent_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .filter(col("label").isin(0, 1))
    )
    labelled = docs_with_stats.select("doc_id", "statistics").join(
        consistent_labels, "doc_id"
    )
    sample_hash = xxhash64("doc_id", lit(settings.seed))
    sample_size = settings.max_training_rows
    candidates = labelled.filter(
        is_sample_candidate(sample_hash, labelled.count(), sample_size)
    )
    return candidates.orderBy(sample_hash, "statistics").limit(sample_size)


def _extract_candidate_rules(sample: DataFrame, settings: RuleSettings) -> list[Rule]:
    features = array(*(col("statistics")[name] for name in STATISTIC_NAMES))
    forest = RandomForestClassifier(
        numTrees=settings.n_trees,
        maxDepth=settings.max_conditions,
        minInstancesPerNode=settings.min_rule_rows,
        maxBins=256,
        seed=settings.seed,
    ).fit(sample.select("label", array_to_vector(features).alias("features")))
    spark = sample.sparkSession
    with scratch_scope():
        model_path = files.join(create_scratch_folder(spark), "forest")
        forest.save(model_path)
        node_rows = spark.read.parquet(files.join(model_path, "data")).collect()
    trees = [{} for _ in range(settings.n_trees)]
    for row in node_rows:
        trees[row.treeID][row.nodeData.id] = row.nodeData
    return sorted({rule for nodes in trees for rule in _iter_path_rules(nodes, 0, {})})


def _iter_path_rules(
    nodes: Mapping[int, Row], node_id: int, path_bounds: Mapping[tuple, float]
) -> Iterator[Rule]:
    """Yield a rule per descendant of ``node_id``. Deeper bounds on a statistic replace looser ones."""
    node = nodes[node_id]
    if node.leftChild < 0:
        return
    statistic = STATISTIC_NAMES[node.split.featureIndex]
    (threshold,) = node.split.leftCategoriesOrThreshold
    for comparison, child_id in (("<=", node.leftChild), (">", node.rightChild)):
        bounds = {**path_bounds, (statistic, comparison): threshold}
        yield tuple(sorted(Condition(*key, bound) for key, bound in bounds.items()))
        yield from _iter_path_rules(nodes, child_id, bounds)


def _fit_rule_weights(
    rules: list[Rule], sample: DataFrame, settings: RuleSettings
) -> RuleEnsemble:
    rule_indicators = expr(array_of(binary_flag(_rule_to_sql(rule)) for rule in rules))
    # Without standardisation, a rule must explain many rows to outweigh the L1 penalty.
    lasso = LogisticRegression(
        regParam=settings.lasso_penalty,
        elasticNetParam=1.0,
        standardization=False,
        maxIter=settings.max_iterations,
    ).fit(sample.select("label", array_to_vector(rule_indicators).alias("features")))
    weights = zip(rules, lasso.coefficients.toArray().tolist())
    return RuleEnsemble(
        lasso.intercept, {rule: weight for rule, weight in weights if weight}
    )


def _rule_to_sql(rule: Rule) -> str:
    return " AND ".join(
        f"statistics.{name} {op} {literal(threshold)}" for name, op, threshold in rule
    )
