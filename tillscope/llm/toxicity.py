"""Toxicity scores from logistic regression, trained by FTRL-proximal (McMahan et al., 2013).

Features are the hashed unigrams, bigrams and skip-grams of a text. Each feature has its own learning
rate, and L1 regularization leaves nearly all weights at exactly zero. The resulting sparse model is
small enough to broadcast, so scoring needs no shuffle.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, greatest, lit, log, when, xxhash64

from tillscope.llm.batches import (
    distinct,
    hash_ngrams,
    positions_by_value,
    split_batches,
    slice_texts,
    hash_words,
)
from tillscope.llm.columns import sample_per_group, text_or_empty
from tillscope.operators.frames import (
    aggregate,
    filter_not_null,
    alias_columns,
    sum_exprs,
)
from tillscope.workspace import pass_tables

MAX_EXAMPLES_PER_CLASS = 10_000
MAX_WEIGHTS = 1 << 20

# Word offsets for unigrams, bigrams and skip-grams with a one-word gap.
_NGRAM_OFFSETS = ((0,), (0, 1), (0, 2))
# Constant feature present in every text; its weight is the intercept.
_INTERCEPT = 0
_SHARD_BYTES = 12 << 20
# Size training partitions by example count, since a long text is no more evidence than a short one.
_LEARNER_EXAMPLES = 4000
_BYTES_PER_BATCH = 1 << 20
_PREFILTER_SIZE = 1 << 20
_ASCII_SEPARATORS = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)

Weights = dict[int, float]


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. The per-feature learning rate is `alpha / (beta + sqrt(sum of squared gradients))`."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.01
    epochs: int = 4
    # Additive smoothing: the pseudo-count per feature, split between the classes by the class prior.
    smoothing: float = 10.0

    def fit(
        self, examples: list[np.ndarray], labels: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Fit one weight per feature. Each example is an array of feature indices into `values`."""
        state = np.zeros((2, len(values)))
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            self.learn(
                state,
                (
                    (examples[row], labels[row])
                    for row in rng.permutation(len(examples))
                ),
                values,
            )
        return self.weights(*state)

    def learn(
        self,
        state: np.ndarray,
        examples: Iterable[tuple[np.ndarray, bool]],
        values: np.ndarray,
        n_learners: int = 1,
    ) -> None:
        """Update `state`, the per-feature FTRL accumulators z and n, in place with one pass over labelled examples.

        Each example is weighted by `n_learners`, so that a learner's local state approximates the merged state.
        """
        z_sums, squared_gradient_sums = state
        for indices, label in examples:
            x = values[indices]
            z = z_sums[indices]
            n = squared_gradient_sums[indices]
            weights = self.weights(z, n)
            gradient = (_sigmoid(weights @ x) - label) * x
            squared_gradient_sums[indices] = updated_n = n + n_learners * gradient**2
            z_sums[indices] = (
                z
                + n_learners * gradient
                - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights
            )

    def weights(self, pull: np.ndarray, squares: np.ndarray) -> np.ndarray:
        """Compute the regularized weights from the FTRL accumulators z (`pull`) and n (`squares`)."""
        thresholded = np.clip(pull, -self.l1, self.l1) - pull
        return thresholded / ((self.beta + np.sqrt(squares)) / self.alpha + self.l2)


def train(
    docs: DataFrame,
    labels: DataFrame,
    ftrl: FtrlConfig = FtrlConfig(),
    max_examples_per_class: int = MAX_EXAMPLES_PER_CLASS,
    text: str = "text",
    label: str = "toxic",
    id_column: str = "doc_id",
) -> Weights:
    """Train on the full texts of at most `max_examples_per_class` ids per label and return the non-zero weights.

    Ids are sampled by hash, and features are counted over the whole sample. In each epoch, every task
    runs FTRL on a few thousand examples from the same initial state, and Spark merges the state deltas.
    The L1 penalty is applied once, to the merged state. The byte size of the texts does not affect the model.
    The state is broadcast, and holds four numbers for each feature that can have a non-zero weight.

    Null labels, null ids and labels without a document are dropped. An id with conflicting labels is
    toxic, duplicate rows count once, and null text is treated as empty. Other columns are ignored. With
    no training examples, the model predicts non-toxic for every text.

    Raises:
        ValueError: If more than `MAX_WEIGHTS` weights remain after regularization, too many to broadcast.
    """
    raw_labels = labels.select(
        *alias_columns({"id": col(id_column), "toxic": col(label).cast("boolean")})
    )
    deduplicated_labels = aggregate(
        filter_not_null(raw_labels, raw_labels.columns), ["id"], toxic="bool_or(toxic)"
    )
    sampled_labels = sample_per_group(
        deduplicated_labels, "toxic", max_examples_per_class
    )
    texts = docs.select(col(id_column).alias("id"), text_or_empty(text).alias("text"))

    with pass_tables(docs.sparkSession, "toxicity") as save:
        examples = save(texts.join(F.broadcast(sampled_labels), "id").distinct())
        totals = examples.selectExpr(
            "sum(octet_length(text) + 1)", "count(*)", "count_if(toxic)"
        )
        [[total_bytes, n_examples, n_toxic]] = totals.collect()
        if not n_examples:
            return {_INTERCEPT: -math.inf}
        shards = examples.repartitionById(
            math.ceil(total_bytes / _SHARD_BYTES), F.hash("id")
        )
        features, values = _compute_log_count_ratios(
            shards, (n_toxic + 1) / (n_examples + 2), ftrl
        )
        weights = (
            _fit_distributed(
                examples,
                math.ceil(n_examples / _LEARNER_EXAMPLES),
                features,
                values,
                ftrl,
            )
            * values
        )
    is_active = (weights != 0) | (features == _INTERCEPT)
    if is_active.sum() > MAX_WEIGHTS:
        raise ValueError(f"The model has over {MAX_WEIGHTS} weights; raise l1")
    return dict(zip(features[is_active].tolist(), weights[is_active].tolist()))


def _compute_log_count_ratios(
    examples: DataFrame, prior: float, ftrl: FtrlConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted candidate features and their log-count ratios (Wang and Manning, 2012).

    A toxic text has a few discriminative words among hundreds of common ones. Without this scaling, the
    common words would fit each example before the discriminative ones gained any weight.

    Features that occur in only one text are uninformative and are dropped. So are features whose summed
    gradients, each bounded by the feature value, can never exceed the L1 penalty.
    """
    occurrences = examples.mapInArrow(_list_features, "feature long, toxic boolean")
    counts = aggregate(
        occurrences,
        ["feature"],
        in_clean="count_if(NOT toxic)",
        in_toxic="count_if(toxic)",
    )
    n_clean = col("in_clean")
    n_toxic = col("in_toxic")
    is_intercept = col("feature") == _INTERCEPT
    ratio = F.abs(
        log(
            (n_toxic / prior + ftrl.smoothing)
            / (n_clean / (1 - prior) + ftrl.smoothing)
        )
    )
    is_informative = (n_clean + n_toxic > 1) & (
        ftrl.epochs * greatest(n_clean, n_toxic) * ratio > ftrl.l1
    )
    candidates = counts.filter(is_intercept | is_informative).withColumn(
        "value", when(is_intercept, 1.0).otherwise(ratio)
    )
    feature_table = candidates.select("feature", "value").toArrow().sort_by("feature")
    return feature_table["feature"].to_numpy(), feature_table["value"].to_numpy()


def _list_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _BYTES_PER_BATCH):
        features_per_text = _extract_features_per_text(batch["text"])
        labels = np.repeat(
            batch["toxic"].to_pylist(), list(map(len, features_per_text))
        )
        yield pa.record_batch(
            {"feature": np.concatenate(features_per_text), "toxic": labels}
        )


def _fit_distributed(
    examples: DataFrame,
    n_learners: int,
    features: np.ndarray,
    values: np.ndarray,
    ftrl: FtrlConfig,
) -> np.ndarray:
    """Fit the feature weights with parallel learners, merging their states after every epoch."""
    broadcast = examples.sparkSession.sparkContext.broadcast
    partitioned = examples.repartitionById(n_learners, F.hash("id")).withColumn(
        "id", xxhash64("id", "text")
    )
    index_features = partial(_index_features, broadcast(features))
    # Unlike a staged table, a checkpoint keeps each learner's examples in one partition.
    indexed = partitioned.mapInArrow(
        index_features, "id long, toxic boolean, places array<int>"
    ).checkpoint()

    state = np.zeros((2, len(features)))
    broadcast_values = broadcast(values)
    for epoch in range(ftrl.epochs):
        broadcast_state = broadcast(state)
        train_epoch = partial(
            _train_epoch, ftrl, n_learners, broadcast_values, broadcast_state
        )
        shuffled = indexed.sortWithinPartitions(xxhash64("id", lit(epoch)))
        deltas = shuffled.mapInArrow(
            train_epoch, "place long, pull double, squares double"
        )
        merged = aggregate(
            deltas, ["place"], **sum_exprs(["pull", "squares"])
        ).toArrow()
        broadcast_state.destroy()
        state[:, merged["place"].to_numpy()] += [
            merged["pull"].to_numpy(),
            merged["squares"].to_numpy(),
        ]
    return ftrl.weights(*state)


def _index_features(
    features: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _BYTES_PER_BATCH):
        indices = [
            _lookup_feature_indices(features.value, hashes)[0]
            for hashes in _extract_features_per_text(batch["text"])
        ]
        column = pa.array(
            [text_indices.astype(np.int32) for text_indices in indices],
            pa.list_(pa.int32()),
        )
        yield batch.select(["id", "toxic"]).append_column("places", column)


def _train_epoch(
    ftrl: FtrlConfig,
    n_learners: int,
    values: Broadcast,
    start: Broadcast,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one learner's state delta, scaled so that each gradient counts once when all deltas are summed."""
    state = start.value.copy()
    for batch in batches:
        examples = (indices.values.to_numpy() for indices in batch["places"])
        ftrl.learn(
            state, zip(examples, batch["toxic"].to_pylist()), values.value, n_learners
        )
    changed_indices = np.flatnonzero((state != start.value).any(axis=0))
    delta_z, delta_n = (
        state[:, changed_indices] - start.value[:, changed_indices]
    ) / n_learners
    yield pa.record_batch(
        {"place": changed_indices, "pull": delta_z, "squares": delta_n}
    )


def _lookup_feature_indices(
    known_features: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matches in the sorted `known_features`, and a mask of which `features` matched."""
    indices = np.searchsorted(known_features, features) % len(known_features)
    is_known = known_features[indices] == features
    return indices[is_known], is_known


def _extract_features_per_text(texts: pa.Array) -> list[np.ndarray]:
    features, row_indices = _extract_features(texts)
    return [
        distinct(features[positions])
        for positions in positions_by_value(row_indices).values()
    ]


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return every feature occurrence and its row index. Hashes keep all 64 bits, since the model is sparse."""
    hashes, word_rows = hash_words(_words(texts))
    intercepts = np.full(len(texts), _INTERCEPT, np.uint64), np.arange(len(texts))
    features, feature_rows = zip(
        intercepts,
        *(hash_ngrams(hashes, word_rows, offsets) for offsets in _NGRAM_OFFSETS),
    )
    return np.concatenate(features).view(np.int64), np.concatenate(feature_rows)


def _words(texts: pa.Array) -> pa.ListArray:
    """Tokenize into lowercase runs of letters, marks and digits. A lookup table handles the common ASCII separators."""
    lowercased = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]+", " "
    )
    normalized = [
        text.translate(_ASCII_SEPARATORS)
        for text in lowercased.cast(pa.binary()).to_pylist()
    ]
    return pc.ascii_split_whitespace(pa.array(normalized, pa.string()))


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def score(docs: DataFrame, weights: Weights, text: str = "text") -> DataFrame:
    """Add a toxicity `score` from 0 to 1 for each full text, and `predicted` (1 if the score is at least 0.5).

    Null or empty text is scored by the intercept alone, and identical texts get identical scores. Each
    feature counts once regardless of text length. Empty input gives empty output. Existing `score` and
    `predicted` columns are replaced, and all other columns pass through.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(weights)

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _Scorer(broadcast_weights.value)
        for texts in batches:
            chunk_scores = [
                scorer(texts[chunk]) for chunk in slice_texts(texts, _BYTES_PER_BATCH)
            ]
            yield pa.array(np.concatenate([np.empty(0), *chunk_scores]))

    scores = arrow_udf(score_batches, "double")(text_or_empty(text))
    return docs.withColumn("score", scores).withColumn(
        "predicted", (col("score") >= 0.5).cast("int")
    )


class _Scorer:
    """Score texts from their summed weights. A prefilter on the low hash bits skips most binary searches."""

    def __init__(self, weights: Weights) -> None:
        self.features, self.weights = map(
            np.array, zip(*sorted(({_INTERCEPT: 0.0} | weights).items()))
        )
        self.sieve = np.zeros(_PREFILTER_SIZE, bool)
        self.sieve[self.features & (_PREFILTER_SIZE - 1)] = True

    def __call__(self, texts: pa.Array) -> np.ndarray:
        features, row_indices = _extract_features(texts)
        is_candidate = self.sieve[features & (_PREFILTER_SIZE - 1)]
        indices, is_known = _lookup_feature_indices(
            self.features, features[is_candidate]
        )
        n_features = len(self.features)
        row_indices, indices = np.divmod(
            distinct(row_indices[is_candidate][is_known] * n_features + indices),
            n_features,
        )
        return _sigmoid(np.bincount(row_indices, self.weights[indices], len(texts)))
