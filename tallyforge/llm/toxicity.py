"""Toxicity classifier trained with positive-unlabelled (PU) learning; needs no negative labels.

Features are words that are significantly overrepresented in the confirmed toxic documents relative
to the corpus. Feature hashing bounds the model size regardless of the vocabulary size. The
unlabelled corpus is hash-partitioned into shards of bounded size. Each shard trains a classifier
against the positive examples, and the weights are averaged. Scores depend only on the text.
"""

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, pmod, xxhash64
from xxhash import xxh32_intdigest, xxh64_intdigest

from tallyforge.llm.positive_unlabelled import (
    SparseExamples,
    sigmoid,
    train_pu_classifier,
)
from tallyforge.llm.workers import (
    WORD_NORMALIZE_TABLE,
    count_words,
    map_texts,
    cache_per_worker,
)
from tallyforge.sources.workspace import materialize, release

log = logging.getLogger(__name__)

# Number of hash buckets, and Spark's XXH64 seed. Words in the same bucket share one feature.
CELLS, _SEED = 1 << 22, 42
# Feature selection thresholds: the minimum lift in the confirmed documents, and the critical value
# of the likelihood-ratio statistic at the 0.1% significance level.
_MIN_LIFT, _MIN_STATISTIC = 2, 10.83
# Per-feature penalty, as a fraction of the sampling error in the feature's gradient.
_REGULARIZATION = 0.05
_FEATURES_SCHEMA = "features array<int>, values array<float>"


@dataclass(frozen=True)
class ToxicityConfig:
    """Training limits on confirmed examples, rows per shard and optimisation steps.

    Confirmed examples over the limit remain in the unlabelled set, which is used in full.
    """

    max_confirmed: int = 20_000
    shard_rows: int = 25_000
    max_steps: int = 5000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier with its final training risk and convergence status.

    `weights` holds one weight per hash bucket in `cells` (sorted ascending), then the intercept.
    """

    cells: np.ndarray
    weights: np.ndarray
    risk: float | None
    converged: bool

    def weight_of(self, word: str) -> float:
        """Return the toxicity weight of a word, or 0 if it is not a feature."""
        return float(
            self.weights[:-1][np.isin(self.cells, _hash_words(word.encode()))].sum()
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and a `score` from 0 to 1 for every row, regardless of its id.

        Texts with no features, including empty and null texts, get the lowest score.
        """
        featurise = _make_featuriser(docs.sparkSession, self.cells)
        weights = self.weights

        def predict_probability(text: bytes) -> tuple[float]:
            indices, values = featurise(text)
            return (sigmoid(weights[indices] @ values + weights[-1]),)

        return map_texts(docs, predict_probability, "score double")


def fit_toxicity_model(
    docs: DataFrame,
    confirmed_ids: DataFrame,
    prior: float,
    config: ToxicityConfig = ToxicityConfig(),
) -> ToxicityModel:
    """Train on `docs`, using those with a `doc_id` in `confirmed_ids` as positive examples.

    `prior` is the fraction of all documents that are toxic. If there are no confirmed documents or
    no discriminative words, every text scores the prior. Rows are deduplicated on id and text so
    that duplicates cannot skew shard sizes.
    """
    if not 0 < prior < 1:
        raise ValueError(f"The prior must lie between 0 and 1, not at {prior}")
    sampled_ids = confirmed_ids.select("doc_id").distinct().orderBy(xxhash64("doc_id"))
    sampled_ids = broadcast(sampled_ids.limit(config.max_confirmed))
    toxic_docs = materialize(
        docs.select("doc_id", "text").join(sampled_ids, "doc_id", "semi").distinct()
    )
    num_docs = docs.count()
    cells = _select_features(docs, toxic_docs, toxic_docs.count() / max(num_docs, 1))
    if not len(cells):
        return ToxicityModel(cells, np.log([prior / (1 - prior)]), None, converged=True)

    featurise = _make_featuriser(docs.sparkSession, cells)
    examples = map_texts(toxic_docs, featurise, _FEATURES_SCHEMA).toArrow()
    get_positives = cache_per_worker(docs.sparkSession, _to_sparse_examples, examples)
    num_features = len(cells)
    release(toxic_docs)

    def train_shard(shard: pa.Table) -> pa.Table:
        positives = get_positives()
        unlabelled = _to_sparse_examples(shard.sort_by("draw"))
        mean_squares = (
            np.bincount(unlabelled.features, unlabelled.values**2, num_features)
            / unlabelled.size
        )
        penalties = _REGULARIZATION * prior * np.sqrt(mean_squares / positives.size)
        values = np.hstack(
            train_pu_classifier(
                positives, unlabelled, prior, penalties, config.max_steps
            )
        )
        return pa.table({"place": np.arange(len(values)), "value": values})

    averaged_df = (
        map_texts(
            docs,
            lambda t: (xxh32_intdigest(t), *featurise(t)),
            f"draw long, {_FEATURES_SCHEMA}",
        )
        .distinct()
        .groupBy(
            pmod(xxhash64("doc_id", "draw"), math.ceil(num_docs / config.shard_rows))
        )
        .applyInArrow(train_shard, "place long, value double")
        .groupBy("place")
        .agg(avg("value").alias("value"))
    )
    values = averaged_df.toArrow().sort_by("place")["value"].to_numpy()
    if values[-1] < 1:
        log.warning("A shard's risk was still falling after %d steps", config.max_steps)
    return ToxicityModel(
        cells, values[:-2], float(values[-2]), converged=bool(values[-1] == 1)
    )


def _words(text: bytes) -> list[bytes]:
    return (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(WORD_NORMALIZE_TABLE)
        .split()
    )


def _hash_words(text: bytes) -> np.ndarray:
    return (
        np.fromiter(map(xxh64_intdigest, _words(text), repeat(_SEED)), np.uint64)
        % CELLS
    )


def _select_features(
    docs: DataFrame, toxic_docs: DataFrame, toxic_fraction: float
) -> np.ndarray:
    """Return the sorted hash buckets of words in more toxic documents than expected by chance."""
    corpus_counts = count_words(docs, lambda text: set(_words(text)))
    toxic_counts = count_words(toxic_docs, lambda text: set(_words(text))).toDF(
        "word", "seen"
    )
    observed = col("seen")
    expected = col("count") * toxic_fraction
    statistic = 2 * (observed * F.log(observed / expected) - observed + expected)
    significant_words = toxic_counts.join(corpus_counts, "word").filter(
        (observed >= _MIN_LIFT * expected) & (statistic >= _MIN_STATISTIC)
    )
    buckets_df = significant_words.select(
        pmod(xxhash64("word"), CELLS).cast("int")
    ).distinct()
    return np.sort(buckets_df.toArrow()[0].to_numpy())


def _make_featuriser(
    spark: SparkSession, cells: np.ndarray
) -> Callable[[bytes], tuple]:
    """Return a function that maps a text to sparse feature indices and values.

    Each value is the square root of the term frequency per 100 words.
    """
    get_index = cache_per_worker(spark, _build_feature_index, cells)

    def featurise(text: bytes) -> tuple[np.ndarray, np.ndarray]:
        word_features = get_index()[_hash_words(text)]
        indices, counts = np.unique(
            word_features[word_features >= 0], return_counts=True
        )
        return indices, np.sqrt(100 * counts / len(word_features), dtype=np.float32)

    return featurise


def _build_feature_index(cells: np.ndarray) -> np.ndarray:
    feature_index = np.full(CELLS, -1, np.int32)
    feature_index[cells] = np.arange(len(cells))
    return feature_index


def _to_sparse_examples(table: pa.Table) -> SparseExamples:
    features = table["features"].combine_chunks()
    values = table["values"].combine_chunks()
    columns = features.value_parent_indices(), features.flatten(), values.flatten()
    return SparseExamples(table.num_rows, *(column.to_numpy() for column in columns))
