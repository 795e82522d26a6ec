"""Text quality classifier: logistic regression on hashed word n-grams with FTRL-Proximal (McMahan et al., 2013)."""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from tunemesh.llm.batches import split_at_mask, map_texts, utf8_bytes
from tunemesh.llm.models import sample_by_hash, load_arrays, save_arrays
from tunemesh.llm.ngrams import hash_strings, ngram_counts, split_words
from tunemesh.llm.ragged import RaggedArray
from tunemesh.workspace import cached, materialize_with_count

_IS_PUNCTUATION = np.array(
    [byte < 0x80 and not chr(byte).isalnum() for byte in range(256)]
)
# Sentinel for a token that repeats one of the previous two, so repetition features generalize to unseen words.
_REHASH_MULTIPLIER = np.uint32(0x5BD1E995)
# Caps the number of labeled ids because they are broadcast.
MAX_EXAMPLES = 2_000_000


@dataclass(frozen=True)
class QualitySettings:
    """Feature, sampling and FTRL hyperparameters. The training schedule is independent of corpus and cluster size.

    Training uses at most `max_examples` labeled documents, sampled by a hash of their id. They are partitioned across
    `shards` tasks, each of which updates the model one example at a time; shard states are averaged after every epoch.
    """

    ngram_words: int = 2
    feature_bits: int = 18
    max_examples: int = 20_000
    shards: int = 8
    epochs: int = 4
    learning_rate: float = 40.0
    smoothing: float = 1.0
    l1: float = 0.001
    l2: float = 0.001


def _extract_features(
    texts: pa.Array, settings: QualitySettings
) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's hashed n-grams and their values: square roots of relative frequencies, for unit L2 norm.

    Case is preserved and each run of punctuation is a separate token, as both help distinguish junk from prose.
    """
    words, offsets = split_words(texts)
    data, word_offsets = utf8_bytes(words)
    tokens, token_offsets = split_at_mask(
        data, word_offsets, np.diff(_IS_PUNCTUATION[data], prepend=False)
    )
    encoded = tokens.dictionary_encode()
    rows = RaggedArray(
        hash_strings(encoded.dictionary).astype(np.uint32)[encoded.indices.to_numpy()],
        token_offsets[offsets],
    )
    symbols, row_ids = rows.values.copy(), rows.owners
    for lag in (1, 2):
        symbols[lag:][
            (rows.values[lag:] == rows.values[:-lag])
            & (row_ids[lag:] == row_ids[:-lag])
        ] = _REHASH_MULTIPLIER
    orders = range(1, settings.ngram_words + 1)
    features, counts = ngram_counts(
        rows.with_values(symbols), orders, settings.feature_bits
    )
    return features, np.sqrt(
        counts / features.with_values(counts).sums()[features.owners]
    ).astype(np.float32)


def _ftrl_weights(
    z: np.ndarray, n: np.ndarray, settings: QualitySettings
) -> np.ndarray:
    """Compute the FTRL weights from the adjusted gradient sums `z` and the squared gradient sums `n`."""
    denominator = (
        settings.smoothing + np.sqrt(n)
    ) / settings.learning_rate + settings.l2
    return (np.clip(z, -settings.l1, settings.l1) - z) / denominator


def _sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def ftrl_step(
    state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int, settings
) -> None:
    """Apply the FTRL update for one example, modifying the `z` and `n` rows of `state` in place."""
    z, n = state[0][features], state[1][features]
    weights = _ftrl_weights(z, n, settings)
    gradient = (_sigmoid((weights * values).sum()) - label) * values
    state[1][features] = new_n = n + gradient * gradient
    state[0][features] = (
        z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / settings.learning_rate * weights
    )


def _train_shard(
    start: np.ndarray, settings: QualitySettings, batches: Iterator[pa.RecordBatch]
):
    state = start.copy()
    n_examples = 0
    bias_index = start.shape[1] - 1
    for batch in batches:
        columns = (
            RaggedArray.from_arrow(batch["features"]),
            RaggedArray.from_arrow(batch["values"]),
            batch["label"].to_pylist(),
        )
        for features, values, label in zip(*columns, strict=True):
            ftrl_step(
                state,
                np.append(features, bias_index),
                np.append(values, np.float32(1)),
                label,
                settings,
            )
        n_examples += len(batch)
    if n_examples:
        yield pa.record_batch({"seen": [n_examples], "state": [state.tobytes()]})


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model. `weights` holds one weight per hashed feature, followed by the bias."""

    weights: np.ndarray
    settings: QualitySettings

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: QualitySettings = QualitySettings(),
    ) -> Self:
        """Fit a model to `labels` (`doc_id`, `quality` 0 or 1) using only the `text` of the labeled documents.

        Labels that are null, not 0 or 1, or have no matching document are ignored. Duplicate ids resolve to the
        minimum label and the minimum text. With no training examples, every score is 0.5.
        """
        if settings.max_examples > MAX_EXAMPLES:
            raise ValueError(f"at most {MAX_EXAMPLES} examples can be sampled")

        def featurize(texts: pa.Array) -> pa.Array:
            features, values = _extract_features(texts, settings)
            columns = features.to_arrow(), features.with_values(values).to_arrow()
            return pa.StructArray.from_arrays(columns, ["features", "values"])

        valid_labels = (
            labels.where(col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.min("quality").alias("label"))
        )
        matched, n_matched = materialize_with_count(
            valid_labels.join(docs.select("doc_id").distinct(), "doc_id", "semi")
        )
        sample = sample_by_hash(matched, "doc_id", n_matched, settings.max_examples)
        examples = (
            docs.select("doc_id", "text")
            .join(broadcast(sample), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.min("text").alias("text"))
            .repartitionById(
                settings.shards, pmod(F.hash("doc_id"), lit(settings.shards))
            )
            .sortWithinPartitions(xxhash64("doc_id"), "doc_id")
            .select(
                "label",
                map_texts(
                    featurize, "text", "features array<int>, values array<float>"
                ).alias("vector"),
            )
            .select("label", "vector.*")
        )
        state = np.zeros((2, (1 << settings.feature_bits) + 1), np.float32)
        with cached(examples):
            for _ in range(settings.epochs):
                shard_states = examples.mapInArrow(
                    partial(_train_shard, state, settings), "seen bigint, state binary"
                )
                shards = shard_states.collect()
                if not shards:
                    break
                weighted_sum = sum(
                    shard.seen * np.frombuffer(shard.state, np.float32)
                    for shard in shards
                )
                state = weighted_sum.reshape(state.shape) / sum(
                    shard.seen for shard in shards
                )
        return cls(_ftrl_weights(*state, settings), settings)

    def _scores(self, texts: pa.Array) -> pa.Array:
        features, values = _extract_features(texts, self.settings)
        products = self.weights[features.values].astype(np.float64) * values
        return pa.array(
            _sigmoid(features.with_values(products).sums() + self.weights[-1])
        )

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add or replace `output_col` with the probability of label 1, from a sparse dot product over the full text.

        A null or empty text is scored on the bias alone. Equal texts get equal scores; all rows and columns are kept.
        """
        return docs.withColumn(output_col, self.probability())

    def probability(self, text: Column | str = "text") -> Column:
        """Return the score of a text column as an expression for use in a filter."""
        return map_texts(self._scores, text, "double")

    def save(self, spark: SparkSession, path: str) -> None:
        save_arrays(spark, path, asdict(self.settings), weights=self.weights)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        settings, arrays = load_arrays(spark, path)
        return cls(settings=QualitySettings(**settings), **arrays)
