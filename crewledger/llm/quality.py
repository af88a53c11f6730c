"""Text quality classifier: logistic regression on hashed word n-grams, trained with FTRL.

Features are unigrams and bigrams of both words and word shapes (such as ``Aa,`` or ``A!``). Shape
features let the model generalise across low-quality pages that have no words in common. There is
no intercept, so a text is rejected only on evidence from its features: one with no known features
scores 0.5.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, xxhash64

from crewledger.functions.columns import ColumnOrName
from crewledger.llm.arrays import hash_pairs, hash_values, run_starts
from crewledger.llm.documents import repartition_small_input, null_to_empty
from crewledger.llm.workers import ship_package
from crewledger.sources.workspace import materialize, temporary_tables

THRESHOLD = 0.3
MAX_EXAMPLES = 20_000
EXAMPLES_PER_LEARNER = 2_500

_FEATURE_BITS = 20
_NUM_FEATURES = 2**_FEATURE_BITS

_SHAPE_CLASSES = {
    b"a": string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    b"A": string.ascii_uppercase.encode(),
    b"0": string.digits.encode(),
}
_SHAPE_TRANSLATION_TABLE = bytes.maketrans(
    b"".join(_SHAPE_CLASSES.values()),
    b"".join(shape * len(members) for shape, members in _SHAPE_CLASSES.items()),
)

SparseVector = tuple[np.ndarray, np.ndarray]


def features(text: bytes) -> SparseVector:
    """Return the sparse feature vector of the full text as indices and values.

    Each value is the square root of the n-gram's relative frequency, so the vector has unit L2 norm
    regardless of text length.
    """
    words = hash_values(text.split())
    char_classes = np.frombuffer(text.translate(_SHAPE_TRANSLATION_TABLE), np.uint8)
    shapes = ~hash_values(char_classes[run_starts(char_classes)].tobytes().split())
    # Use a dedicated shape for a word that repeats the previous word.
    shapes[1:][words[1:] == words[:-1]] = 1

    ngrams = [
        words,
        hash_pairs(words[:-1], words[1:]),
        shapes,
        hash_pairs(shapes[:-1], shapes[1:]),
    ]
    buckets = np.sort(
        (np.concatenate(ngrams) >> np.uint64(64 - _FEATURE_BITS)).astype(np.int32)
    )
    starts = run_starts(buckets)
    values = np.sqrt(np.diff(starts, append=len(buckets)) / max(len(buckets), 1))
    return buckets[starts], values.astype(np.float32)


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader with per-feature learning rates (McMahan et al., 2013)."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 4

    def fit(
        self, examples: Sequence[SparseVector], labels: Sequence[int]
    ) -> np.ndarray:
        """Train for ``epochs`` passes over the examples, in order, and return all feature weights."""
        z = np.zeros(_NUM_FEATURES)
        n = np.zeros(_NUM_FEATURES)
        for _ in range(self.epochs):
            for (indices, values), label in zip(examples, labels):
                old_z, old_n = z[indices], n[indices]
                weights = self._leader(old_z, old_n)
                gradient = (_sigmoid((weights * values).sum()) - label) * values
                n[indices] = new_n = old_n + gradient**2
                sigma = (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha
                z[indices] = old_z + gradient - sigma * weights
        return self._leader(z, n)

    def _leader(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights minimising the regularised loss so far, 0 where ``abs(z) <= l1``."""
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier. Its weights take 4 MB regardless of training set size."""

    weights: Broadcast

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability that a text is high quality. Null and empty texts score 0.5."""
        broadcast_weights = self.weights

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            vectors = (features(text.as_py()) for text in texts)
            margins = (
                (broadcast_weights.value[indices] * values).sum(dtype=float)
                for indices, values in vectors
            )
            return pa.array(map(_sigmoid, margins), pa.float64())

        return quality_score(null_to_empty(text).cast("binary"))

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter ``docs`` to rows scoring at least ``threshold``, keeping all columns."""
        return repartition_small_input(docs).filter(self.score() >= threshold)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    method: Ftrl = Ftrl(),
) -> QualityModel:
    """Train a classifier on ``docs`` to predict the ``quality`` (0 or 1) given in ``labels``.

    Examples are partitioned into bounded-size shards, one model is trained per shard in parallel,
    and the weights are averaged (Zinkevich et al., 2010). Other label values, null ids and labels
    with no matching document are ignored. An id with conflicting labels is labelled 0, and an id
    with several rows yields one example, using its lexicographically greatest text. With no
    examples, every text scores 0.5.

    Args:
        max_examples: Maximum number of labelled documents to train on. They are sampled by a hash
            of their id, so the result is deterministic.
    """
    spark = docs.sparkSession
    ship_package(spark)
    valid_labels = labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality")
    valid_labels = valid_labels.groupBy("doc_id").agg(F.min("quality").alias("label"))
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")

    def train_shard(examples: pa.Table) -> pa.Table:
        shuffled = examples.sort_by("lot")
        vectors = [features(text.as_py()) for text in shuffled["text"]]
        weights = method.fit(vectors, shuffled["label"].to_pylist())
        nonzero_indices = np.flatnonzero(weights)
        return pa.table(
            {"feature": nonzero_indices, "weight": weights[nonzero_indices]}
        )

    with temporary_tables(spark):
        sampled_labels = _draw(materialize(matched_labels, "labels"), max_examples)
        num_shards = max(math.ceil(sampled_labels.count() / EXAMPLES_PER_LEARNER), 1)
        weight_sums = (
            docs.select("doc_id", null_to_empty().cast("binary").alias("text"))
            .join(broadcast(sampled_labels), "doc_id")
            .groupBy("lot", "label")
            .agg(F.max("text").alias("text"))
            .withColumn("learner", pmod("lot", lit(num_shards)).cast("int"))
            .repartitionById(num_shards, "learner")
            .groupBy("learner")
            .applyInArrow(train_shard, "feature long, weight double")
            .groupBy("feature")
            .agg(
                F.sum(col("weight").cast("decimal(18,9)"))
                .cast("double")
                .alias("weight")
            )
            .toArrow()
        )
    weights = np.zeros(_NUM_FEATURES, np.float32)
    weights[weight_sums["feature"].to_numpy()] = (
        weight_sums["weight"].to_numpy() / num_shards
    )
    return QualityModel(spark.sparkContext.broadcast(weights))


def _draw(labels: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` labels by lowest id hash. Downsampling first keeps the sort small."""
    downsample_factor = labels.count() // (4 * size + 100) + 1
    candidates = labels.filter(pmod(F.hash("doc_id"), lit(downsample_factor)) == 0)
    sample = candidates.withColumn("lot", xxhash64("doc_id")).orderBy("lot").limit(size)
    return materialize(sample, "examples")


def _sigmoid(margin: float) -> float:
    return 0.5 + 0.5 * math.tanh(margin / 2)
