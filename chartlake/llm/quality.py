"""Document quality scoring with a Bradley-Terry model and a quantile cutoff.

A document's *strength* is a linear function of its text signals, and the odds that one document is
preferred to another are the exponential of the difference in strength. The weights can therefore be
fitted by logistic regression, without an intercept, on the signal differences of preference pairs.
"""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    explode,
    greatest,
    lit,
    transform,
    when,
    xxhash64,
    zip_with,
)

from chartlake.llm.documents import select_key_and_text, exclude_documents
from chartlake.llm.labels import sigmoid, get_valid_labels
from chartlake.llm.text_signals import SIGNALS, text_signals
from chartlake.operators.ranking import with_rank
from chartlake.sources.scratch import materialize, staged

# Score assigned to a document whose strength is exactly at the cutoff.
QUALITY_THRESHOLD = 0.7


def compute_quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    drop_fraction: float | None = None,
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Return one row per document with `doc_id`, `strength`, `score` (0 to 1) and a `kept` flag.

    `labels` has `doc_id` and `label` (1 for high quality, 0 for low). The cutoff is the
    `drop_fraction` quantile of all strengths; if omitted, the fraction comes from
    `estimate_low_quality_share`. The score increases with strength and equals `threshold` at the
    cutoff, so ties at the cutoff are kept.

    Scores depend only on the text, and null text is treated as empty. Unless the labels include
    both classes, no ranking can be fitted: all documents score `threshold` and are kept.
    """
    scored = _score_documents(docs, labels, drop_fraction, threshold)
    return scored.select("doc_id", "strength", "score", "kept")


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, drop_fraction: float | None = None
) -> DataFrame:
    """Return the rows of `docs` that `compute_quality_scores` marks as kept, unchanged."""
    rejected = _score_documents(docs, labels, drop_fraction, QUALITY_THRESHOLD).filter(
        ~col("kept")
    )
    return exclude_documents(docs, rejected.select("key"))


def _score_documents(
    docs: DataFrame, labels: DataFrame, drop_fraction: float | None, threshold: float
) -> DataFrame:
    signals = compute_signals(docs)
    with staged(get_valid_labels(labels, signals)) as valid_labels:
        strengths = with_strength(
            signals, fit_weights(signals, build_preference_pairs(valid_labels))
        )
        fraction = (
            estimate_low_quality_share(strengths, valid_labels)
            if drop_fraction is None
            else drop_fraction
        )
    margin = col("strength") - compute_strength_quantile(strengths, fraction)
    score = sigmoid(margin + math.log(threshold / (1 - threshold)))
    # Clamp so that floating-point error cannot push a document at the cutoff below the threshold.
    score = when(margin >= 0, greatest(score, lit(threshold))).otherwise(score)
    return strengths.withColumns({"score": score, "kept": score >= threshold})


def compute_signals(docs: DataFrame) -> DataFrame:
    """Materialize each document's `key`, `doc_id` and `signals` in a single scan of the texts."""
    signals = text_signals(col("text")).alias("signals")
    return materialize(select_key_and_text(docs).select("key", "key.doc_id", signals))


def build_preference_pairs(labels: DataFrame, opponents: int = 4) -> DataFrame:
    """Pair high-quality (`winner`) and low-quality (`loser`) ids from `doc_id` and `label` rows.

    Both classes are ordered pseudo-randomly. Each majority-class document is paired with the next
    `opponents` minority-class documents, so every document is used and the pair count stays linear.
    """
    class_counts = {0: 0, 1: 0} | dict(labels.groupBy("label").count().collect())
    minority_label = min(class_counts, key=class_counts.get)
    roles = {0: "loser", 1: "winner"}
    hashed = labels.withColumn("draw", xxhash64("doc_id"))
    ranked = with_rank(hashed, ["label"], ["draw", "doc_id"], "number")
    rank = col("number")
    is_minority = col("label") == minority_label
    opponent_ranks = [
        (rank * opponents + i) % max(class_counts[minority_label], 1) + 1
        for i in range(opponents)
    ]
    opponent_rank = explode(array_distinct(array(*opponent_ranks))).alias("number")
    majority = ranked.filter(~is_minority).select(
        col("doc_id").alias(roles[1 - minority_label]), opponent_rank
    )
    minority = ranked.filter(is_minority).select(
        col("doc_id").alias(roles[minority_label]), rank
    )
    return majority.join(minority, "number").select("winner", "loser")


def fit_weights(
    signals: DataFrame, pairs: DataFrame, reg_param: float = 1e-5
) -> list[float]:
    """Fit one weight per signal on all `winner`/`loser` pairs; return zeros if there are none."""
    signals_by_id = signals.groupBy("doc_id").agg(F.min("signals"))
    for role in ("winner", "loser"):
        pairs = pairs.join(signals_by_id.toDF(role, f"{role}_signals"), role)
    signal_diff = zip_with(
        "winner_signals", "loser_signals", lambda winner, loser: winner - loser
    )
    with staged(pairs.select(signal_diff.alias("lead"))) as diffs:
        if diffs.isEmpty():
            return [0.0] * len(SIGNALS)
        # Each pair yields a positive example and a negative one with the difference negated.
        examples = diffs.withColumn("label", explode(lit([0, 1])))
        features = transform("lead", lambda diff: diff * (2 * col("label") - 1))
        estimator = LogisticRegression(
            fitIntercept=False, regParam=reg_param, maxIter=60
        )
        model = estimator.fit(
            examples.select("label", array_to_vector(features).alias("features"))
        )
    return model.coefficients.toArray().tolist()


def with_strength(signals: DataFrame, weights: list[float]) -> DataFrame:
    """Replace the `signals` column with its weighted sum, `strength`."""
    terms = (col("signals")[index] * weight for index, weight in enumerate(weights))
    return signals.withColumn("strength", sum(terms)).drop("signals")


def estimate_low_quality_share(strengths: DataFrame, labels: DataFrame) -> float:
    """Estimate the fraction of low-quality documents among those that have a `strength`.

    The labelled sample may be biased, so its low-quality fraction is only used to find a strength
    cutoff. The estimate is the fraction of the whole corpus below that cutoff.
    """
    labelled = strengths.join(labels, "doc_id")
    cutoff = compute_strength_quantile(
        labelled, labelled.agg(avg(1 - col("label"))).first()[0] or 0
    )
    return strengths.agg(avg((col("strength") < cutoff).cast("int"))).first()[0] or 0.0


def compute_strength_quantile(strengths: DataFrame, fraction: float) -> float:
    """Return the exact strength midway between the lowest `fraction` of rows and the rest."""
    if not 0 <= fraction <= 1:
        raise ValueError("A share lies between 0 and 1.")
    ranked = with_rank(
        strengths.select("strength", "key"), [], ["strength", "key"], "place"
    )
    cutoff_rank = round(fraction * strengths.count())
    boundary_rows = ranked.filter(col("place").between(cutoff_rank, cutoff_rank + 1))
    return boundary_rows.agg(avg("strength")).first()[0] or 0.0
