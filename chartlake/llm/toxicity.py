"""Toxicity scoring with a linear classifier over character n-grams with naive Bayes features.

Follows Wang and Manning, "Baselines and Bigrams" (2012): each n-gram feature is scaled by its
log-count ratio between toxic and clean texts, which biases a regularised logistic regression
towards the n-grams that naive Bayes finds informative. The base feature is the n-gram's log-scaled
density in the text, so that chance matches do not inflate the scores of long texts.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    greatest,
    lit,
    log,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from chartlake.llm.arrays import map_texts, find_run_starts, slice_by_text_size
from chartlake.llm.documents import text_or_empty
from chartlake.llm.labels import sigmoid, get_valid_labels
from chartlake.sources.scratch import staged

NGRAM_LENGTHS = (4, 5, 6)
# Density is measured per _PAGE_BYTES of text, with _LINE_BYTES added to each length as smoothing.
_PAGE_BYTES, _LINE_BYTES = 2000, 100
# N-grams are hashed into this many bits, which bounds the size of the count arrays and the model.
_NGRAM_HASH_BITS = 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Each training task sends a model-sized gradient per iteration, regardless of its row count.
_EXAMPLES_PER_TASK = 20_000
_EXAMPLE_SCHEMA = StructType().add("label", "integer").add("features", VectorUDT())


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    Training uses at most `max_rows` distinct labelled texts, sampled by hash. This limit allows
    the labels to be broadcast, which avoids shuffling the texts.

    N-grams with an absolute log-count ratio below `min_ratio` are dropped: scaling would reduce
    them to almost zero, and such common n-grams would make every vector dense. The rest are
    selected if their chi-squared statistic against the label reaches `min_evidence`, keeping at
    least the top `min_grams` and at most the top `max_grams`. `smoothing` is a pseudocount added to
    each n-gram's document frequency, split between the classes in proportion to their sizes.
    `penalty` is the L2 regularisation strength relative to the summed loss.
    """

    max_rows: int = 100_000
    min_ratio: float = 1.0
    min_evidence: float = 20.0
    min_grams: int = 1000
    max_grams: int = 50_000
    smoothing: float = 2.0
    penalty: float = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed n-grams with their naive Bayes log-count ratios and their fitted weights."""

    grams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic. Empty or null text uses only the bias."""
        kernel = partial(
            _weighted_sum, _NgramLookup(self.grams), self.ratios * self.weights
        )
        return sigmoid(map_texts(kernel, "double", text) + self.bias)


def score_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Fit a model on `labels` and return `doc_id` and `score` for each row of `docs`."""
    model = fit_toxicity(docs, labels, config)
    return docs.select("doc_id", model.score(col("text")).alias("score"))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on `docs` joined to `labels` on `doc_id`, where `label` is 1 if toxic, else 0.

    Texts are deduplicated per label; otherwise a heavily duplicated text would make its n-grams
    look informative. Duplicate rows therefore have no effect, and different texts that share an id
    each get its label. If either class has no examples, the model predicts the smoothed toxic rate
    for every text.
    """
    text = text_or_empty().cast("binary")
    texts = docs.select("doc_id", xxhash64(text).alias("draw"), text.alias("text"))
    with staged(
        _draw_sample(texts, get_valid_labels(labels, docs), config.max_rows)
    ) as sample:
        n_clean, n_toxic = sample.agg(
            *(count_if(col("label") == label) for label in (0, 1))
        ).first()
        labelled = _get_sampled_texts(texts, sample)
        ngrams, ratios = np.empty(0, np.int64), np.empty(0)
        if n_clean and n_toxic:
            ngrams, ratios = _log_count_ratios(labelled, n_clean, n_toxic, config)
        if not len(ngrams):
            return ToxicityModel(
                ngrams, ratios, np.empty(0), math.log((n_toxic + 1) / (n_clean + 1))
            )
        vectors = labelled.mapInArrow(
            partial(_build_training_examples, _NgramLookup(ngrams), ratios),
            _EXAMPLE_SCHEMA,
        )
        # Standardising the features would undo the naive Bayes scaling.
        estimator = LogisticRegression(
            regParam=config.penalty / (n_clean + n_toxic),
            standardization=False,
            maxIter=60,
        )
        with staged(vectors) as examples:
            model = estimator.fit(
                examples.coalesce(math.ceil((n_clean + n_toxic) / _EXAMPLES_PER_TASK))
            )
    return ToxicityModel(ngrams, ratios, model.coefficients.toArray(), model.intercept)


def _draw_sample(texts: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample distinct (`draw`, `label`) pairs, each with one `doc_id` and its count in `rows`."""
    doc_counts = texts.join(labels, "doc_id").groupBy("draw", "label", "doc_id").count()
    representative = F.min(struct(col("count").alias("rows"), "doc_id")).alias("holder")
    distinct = (
        doc_counts.groupBy("draw", "label")
        .agg(representative)
        .select("draw", "label", "holder.*")
    )
    return distinct.orderBy("draw", "label").limit(max_rows)


def _get_sampled_texts(texts: DataFrame, sample: DataFrame) -> DataFrame:
    """Return `label` and `text` for each sample row. Only duplicate rows are shuffled."""

    def join_texts(condition: Column) -> DataFrame:
        matched = texts.join(broadcast(sample.where(condition)), ["doc_id", "draw"])
        return matched.select("label", "text")

    return join_texts(col("rows") == 1).union(join_texts(col("rows") > 1).distinct())


def _log_count_ratios(
    labelled: DataFrame, n_clean: int, n_toxic: int, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top n-grams ranked by chi-squared, and their toxic-to-clean log-count ratios."""
    # Each task emits a count per n-gram it saw, so keep the task count independent of the file count.
    coalesced = labelled.coalesce(labelled.sparkSession.sparkContext.defaultParallelism)
    counts = coalesced.mapInArrow(
        _count_ngrams_by_label, "gram long, clean long, toxic long"
    )
    clean_freq = F.sum("clean").cast("double")
    toxic_freq = F.sum("toxic").cast("double")
    total = n_clean + n_toxic
    doc_freq = clean_freq + toxic_freq
    prior_rate = config.smoothing / total
    # Chi-squared with Yates's correction, which keeps rare n-grams from appearing significant.
    corrected_diff = greatest(
        F.abs(toxic_freq * n_clean - clean_freq * n_toxic) - total / 2, lit(0)
    )
    chi_squared = try_divide(
        total * corrected_diff**2, doc_freq * (total - doc_freq) * n_clean * n_toxic
    )
    toxic_rate = toxic_freq / n_toxic + prior_rate
    clean_rate = clean_freq / n_clean + prior_rate
    scored = counts.groupBy("gram").agg(
        zeroifnull(chi_squared).alias("evidence"),
        log(toxic_rate / clean_rate).alias("ratio"),
    )
    scored = scored.where(F.abs("ratio") >= config.min_ratio)
    top_ngrams = (
        scored.orderBy(desc("evidence"), "gram").limit(config.max_grams).toArrow()
    )
    n_significant = np.count_nonzero(
        top_ngrams["evidence"].to_numpy() >= config.min_evidence
    )
    top_ngrams = top_ngrams[: max(n_significant, config.min_grams)]
    return top_ngrams["gram"].to_numpy(), top_ngrams["ratio"].to_numpy()


def _grams(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hashes of the lower-cased texts' n-grams, per n-gram length."""
    padded = [f" {text.decode(errors='replace').lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    # Treat line breaks and other control characters as spaces.
    code_points = np.maximum(code_points, ord(" ")).astype(np.uint64)
    rows = np.repeat(np.arange(len(texts)), list(map(len, padded)))
    hashes = code_points * _HASH_MULTIPLIER
    for length in range(2, max(NGRAM_LENGTHS) + 1):
        hashes = (hashes[:-1] + code_points[length - 1 :]) * _HASH_MULTIPLIER
        if length in NGRAM_LENGTHS:
            end_rows = rows[length - 1 :]
            same_row = end_rows == rows[: len(hashes)]
            yield end_rows[same_row], (
                hashes[same_row] >> np.uint64(64 - _NGRAM_HASH_BITS)
            ).view(np.int64)


def _count_row_ngram_pairs(
    occurrences: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, ...]:
    """Return the distinct (row, n-gram) pairs in ascending order, with their counts."""
    pairs = np.sort(
        np.concatenate(
            [rows << _NGRAM_HASH_BITS | ngrams for rows, ngrams in occurrences]
        )
    )
    run_starts = find_run_starts(pairs)
    pairs, counts = pairs[run_starts], np.diff(run_starts, append=len(pairs))
    return pairs >> _NGRAM_HASH_BITS, pairs & (2**_NGRAM_HASH_BITS - 1), counts


def _count_ngrams_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each n-gram's document frequency in a partition's clean and toxic texts."""
    counts = np.zeros(2 << _NGRAM_HASH_BITS, np.int32)
    for batch in batches:
        for chunk in slice_by_text_size(batch["text"]):
            rows, ngrams, _ = _count_row_ngram_pairs(
                _grams(batch["text"][chunk].to_pylist())
            )
            np.add.at(
                counts, 2 * ngrams + batch["label"][chunk].to_numpy()[rows], np.int32(1)
            )
    seen = np.flatnonzero(counts[::2] | counts[1::2])
    clean_freq, toxic_freq = (
        counts[2 * seen + label].astype(np.int64) for label in (0, 1)
    )
    yield pa.record_batch({"gram": seen, "clean": clean_freq, "toxic": toxic_freq})


class _NgramLookup:
    """Finds the model's n-grams in texts. The lookup array is built lazily in each task."""

    def __init__(self, ngrams: np.ndarray):
        self._grams, self._numbers = ngrams, None

    def densities(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """Return the row, feature index and log-scaled density of each match, in ascending order."""
        if self._numbers is None:
            self._numbers = np.full(2**_NGRAM_HASH_BITS, -1, np.int32)
            self._numbers[self._grams] = np.arange(len(self._grams))
        indexed = ((rows, self._numbers[ngrams]) for rows, ngrams in _grams(texts))
        rows, indices, counts = _count_row_ngram_pairs(
            (rows[idx >= 0], idx[idx >= 0]) for rows, idx in indexed
        )
        length_norms = (np.fromiter(map(len, texts), float) + _LINE_BYTES) / _PAGE_BYTES
        return rows, indices, np.log1p(counts / length_norms[rows])


def _build_training_examples(
    table: _NgramLookup, ratios: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each text as a sparse vector of n-gram densities scaled by their log-count ratios."""
    vector_fields = list(to_arrow_type(VectorUDT()))
    for batch in batches:
        for chunk in slice_by_text_size(batch["text"]):
            labels = batch["label"][chunk]
            rows, indices, densities = table.densities(batch["text"][chunk].to_pylist())
            offsets = np.searchsorted(rows, np.arange(len(labels) + 1)).astype(np.int32)
            vector_arrays = [
                np.zeros(len(labels), np.int8),
                np.full(len(labels), len(ratios), np.int32),
                pa.ListArray.from_arrays(
                    offsets, indices.astype(np.int32), vector_fields[2].type
                ),
                pa.ListArray.from_arrays(
                    offsets, densities * ratios[indices], vector_fields[3].type
                ),
            ]
            features = pa.StructArray.from_arrays(vector_arrays, fields=vector_fields)
            yield pa.record_batch({"label": labels, "features": features})


def _weighted_sum(
    table: _NgramLookup, weights: np.ndarray, texts: list[bytes]
) -> pa.Array:
    rows, indices, densities = table.densities(texts)
    return pa.array(
        np.bincount(rows, densities * weights[indices], len(texts)), pa.float64()
    )
