"""Nearest-centroid language identification with several TF-IDF centroids per language and a rejection threshold."""

from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, desc, explode, median

from tunemesh.llm.batches import map_texts, chunk_slices
from tunemesh.llm.models import OVERSAMPLING_FACTOR, load_arrays, lot, save_arrays
from tunemesh.llm.ngrams import ngram_counts
from tunemesh.llm.ragged import RaggedArray, lengths_to_offsets
from tunemesh.workspace import cached, literal_table

UNDETERMINED = "und"
FEATURE_BITS = 20
# Together with `vocabulary` and `centroids`, this bounds the size of the model sent to every task.
MAX_LANGUAGES = 500
# Texts are bucketed by the bit length of their total n-gram count.
NUM_LENGTH_BUCKETS = 40
MIN_BUCKET_EXAMPLES = 5
# Each task emits partial sums for every language in its partition. Examples are partitioned in single-language bundles,
# so the number of partial sums is bounded by the number of bundles, regardless of the task count.
BUNDLE_EXAMPLES = 125
_SPACE = ord(" ")
_LETTER = regex.compile(r"\p{L}")
_MARK = regex.compile(r"\p{M}")


@dataclass(frozen=True)
class LanguageSettings:
    """Settings for feature extraction, sampling, clustering and rejection.

    Each language is trained on at most `max_examples` documents, sampled by hash. Features are character n-grams of
    length up to `ngram_chars`; centroids keep the top `vocabulary` n-grams by relative document frequency in any one
    language. A text is rejected if its cosine similarity is at most `min_likeness` times the median for training texts
    of similar length.
    """

    ngram_chars: int = 3
    max_examples: int = 1000
    vocabulary: int = 32_768
    centroids: int = 4
    iterations: int = 3
    min_likeness: float = 0.3


def _normalize_letters(texts: pa.Array) -> RaggedArray:
    """Return each text's lowercase code points, with one space around every run of letters; empty if it has none."""
    padded = [
        f" {text.lower()} " if _LETTER.search(text) else ""
        for text in texts.to_pylist()
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    char_map = np.zeros(code_points.max(initial=0) + 1, np.uint32)
    char_map[code_points] = _SPACE
    for code_point in np.flatnonzero(char_map).tolist():
        if _LETTER.match(chr(code_point)) or _MARK.match(chr(code_point)):
            char_map[code_point] = code_point
    normalized = RaggedArray(
        char_map[code_points], lengths_to_offsets(list(map(len, padded)))
    )
    is_letter = normalized.values != _SPACE
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[normalized.offsets[:-1][normalized.lengths > 0]] = True
    return normalized.where(keep_mask)


def _term_counts(texts: pa.Array, ngram_chars: int) -> tuple[RaggedArray, np.ndarray]:
    return ngram_counts(
        _normalize_letters(texts), range(1, ngram_chars + 1), FEATURE_BITS
    )


def _sample_per_language(docs: DataFrame, max_examples: int) -> DataFrame:
    """Sample up to `max_examples` texts per `lang`, numbered by `draw`. Texts without letters are skipped."""
    labelled_df = docs.select("doc_id", "text", "lang").where("lang IS NOT NULL")
    lang_counts = labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} distinct values of lang")
    fractions = [
        (lang, OVERSAMPLING_FACTOR * max_examples / count)
        for lang, count in lang_counts
    ]
    return (
        labelled_df.join(
            broadcast(
                literal_table(docs.sparkSession, fractions, "lang string, share double")
            ),
            "lang",
        )
        .withColumn("lot", lot("doc_id", "text"))
        .where((col("lot") <= col("share")) & col("text").rlike(_LETTER.pattern))
        .withColumn(
            "draw", F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
        )
        .where(col("draw") <= max_examples)
    )


def _iter_stored_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, RaggedArray, np.ndarray]]:
    for batch in batches:
        for chunk in chunk_slices(batch["features"].value_lengths().to_numpy()):
            yield batch[chunk], RaggedArray.from_arrow(batch["features"][chunk]), batch[
                "counts"
            ][chunk].flatten().to_numpy()


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid language classifier over the hashed n-grams in `terms`.

    `centroids[term, language, cluster]` holds the centroid weights and `typical[language, length bucket]` the median
    cosine similarities. `centroids` and `idf` end with an extra entry for out-of-vocabulary n-grams, which only
    contribute to a vector's norm.
    """

    settings: LanguageSettings
    languages: np.ndarray
    terms: np.ndarray
    idf: np.ndarray
    centroids: np.ndarray
    typical: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: LanguageSettings = LanguageSettings()
    ) -> Self:
        """Fit on `text` and `lang`. Rows with a null `lang` or no letters are ignored; rows are not deduplicated.

        Runs spherical k-means within each language. Each iteration is a single Spark pass over all languages.
        """

        def count_terms(texts: pa.Array) -> pa.Array:
            features, counts = _term_counts(texts, settings.ngram_chars)
            columns = (
                features.to_arrow(),
                features.with_values(counts.astype(np.int32)).to_arrow(),
            )
            return pa.StructArray.from_arrays(columns, ["features", "counts"])

        bundle_id = ceil(col("draw") / BUNDLE_EXAMPLES)
        examples = (
            _sample_per_language(docs, settings.max_examples)
            .repartition(
                docs.sparkSession.sparkContext.defaultParallelism, "lang", bundle_id
            )
            .select(
                "lang",
                "draw",
                map_texts(
                    count_terms, "text", "features array<int>, counts array<int>"
                ).alias("terms"),
            )
            .select("lang", "draw", "terms.*")
        )
        with cached(examples):
            model = cls._unclustered(examples, settings)
            if not len(model.languages):
                return model
            for _ in range(1 + settings.iterations):
                model = model._reclustered(examples)
            return model._calibrated(examples)

    @classmethod
    def _unclustered(cls, examples: DataFrame, settings: LanguageSettings) -> Self:
        lang_counts = sorted(examples.groupBy("lang").count().collect())
        top_terms = (
            examples.select("lang", explode("features").alias("term"))
            .groupBy("lang", "term")
            .count()
            .join(
                broadcast(
                    literal_table(
                        examples.sparkSession, lang_counts, "lang string, size bigint"
                    )
                ),
                "lang",
            )
            .groupBy("term")
            .agg(
                F.sum("count").alias("documents"),
                F.max(col("count") / col("size")).alias("share"),
            )
            .orderBy(desc("share"), "term")
            .limit(settings.vocabulary)
            .toArrow()
        )
        num_docs = sum(count for _, count in lang_counts)
        idf = 1 + np.log(
            (1 + num_docs) / (1 + np.append(top_terms["documents"].to_numpy(), 0))
        )
        return cls(
            settings,
            np.array([lang for lang, _ in lang_counts], str),
            top_terms["term"].to_numpy(),
            idf.astype(np.float32),
            np.zeros((len(idf), len(lang_counts), settings.centroids), np.float32),
            np.zeros((len(lang_counts), NUM_LENGTH_BUCKETS)),
        )

    def _vectors(
        self, features: RaggedArray, counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yield each text's term indices into `centroids`, L2-normalised TF-IDF values and length bucket."""
        indices = features.with_values(self._row_of[features.values])
        tfidf = (1 + np.log(counts.astype(np.float32))) * self.idf[indices.values]
        tfidf /= np.repeat(
            np.sqrt(indices.with_values(tfidf * tfidf).sums()), indices.lengths
        )
        length_buckets = np.frexp(indices.with_values(counts).sums())[1]
        return zip(
            indices, indices.with_values(tfidf), length_buckets.tolist(), strict=True
        )

    @cached_property
    def _row_of(self) -> np.ndarray:
        term_to_index = np.full(1 << FEATURE_BITS, len(self.terms), np.int32)
        term_to_index[self.terms] = np.arange(len(self.terms))
        return term_to_index

    def _cosines(self, indices: np.ndarray, tfidf: np.ndarray) -> np.ndarray:
        flat_centroids = self.centroids.reshape(len(self.centroids), -1)
        return (tfidf @ flat_centroids.take(indices, axis=0)).reshape(
            self.centroids.shape[1:]
        )

    def _labelled_vectors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        lang_to_id = {
            lang: lang_id for lang_id, lang in enumerate(self.languages.tolist())
        }
        for batch, features, counts in _iter_stored_counts(batches):
            labels = batch["lang"].to_pylist(), batch["draw"].to_pylist()
            for lang, row_number, vector in zip(
                *labels, self._vectors(features, counts), strict=True
            ):
                yield lang_to_id[lang], row_number, *vector

    def _reclustered(self, examples: DataFrame) -> Self:
        """Run one k-means iteration. The first assigns examples round-robin. Empty clusters are not reseeded."""

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Sum in fixed point so that the result does not depend on partitioning.
            sums = np.zeros(self.centroids.shape, np.int64)
            is_first = not self.centroids.any()
            for lang_id, row_number, indices, tfidf, _ in self._labelled_vectors(
                batches
            ):
                cluster = (
                    row_number % sums.shape[2]
                    if is_first
                    else self._cosines(indices, tfidf)[lang_id].argmax()
                )
                sums[indices, lang_id, cluster] += (tfidf * 2**24).astype(np.int64)
            nonzero_cells = np.flatnonzero(sums[:-1])
            yield pa.record_batch(
                {"cell": nonzero_cells, "part": sums.flat[nonzero_cells]}
            )

        partial_sums = examples.mapInArrow(
            compute_partial_sums, "cell bigint, part bigint"
        )
        totals = (
            partial_sums.groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
        )
        centroids = np.zeros_like(self.centroids)
        centroids.flat[totals["cell"].to_numpy()] = totals["total"].to_numpy()
        return replace(
            self, centroids=centroids / np.maximum(np.linalg.norm(centroids, axis=0), 1)
        )

    def _calibrated(self, examples: DataFrame) -> Self:
        """Compute the median cosine similarity per language and length bucket, since short texts score lower."""

        def score_examples(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            records = [
                {
                    "language": lang_id,
                    "class": bucket,
                    "cosine": float(self._cosines(indices, tfidf)[lang_id].max()),
                }
                for lang_id, _, indices, tfidf, bucket in self._labelled_vectors(
                    batches
                )
            ]
            if records:
                yield pa.RecordBatch.from_pylist(records)

        scored_df = examples.mapInArrow(
            score_examples, "language bigint, class bigint, cosine double"
        )
        medians = scored_df.groupBy("language", "class").agg(
            median("cosine"), F.count("*").alias("size")
        )
        median_rows = sorted(
            medians.where(col("size") >= MIN_BUCKET_EXAMPLES).collect()
        )
        median_cosines = np.zeros_like(self.typical)
        for lang_id in range(len(median_cosines)):
            points = [
                (0, 0.0),
                *(
                    (bucket, cosine)
                    for row_lang, bucket, cosine, _ in median_rows
                    if row_lang == lang_id
                ),
            ]
            median_cosines[lang_id] = np.interp(
                np.exp2(np.arange(NUM_LENGTH_BUCKETS) / 2), *_to_sqrt_lengths(points)
            )
        return replace(self, typical=median_cosines)

    def _identify(self, texts: pa.Array) -> pa.Array:
        predictions = []
        for indices, tfidf, bucket in self._vectors(
            *_term_counts(texts, self.settings.ngram_chars)
        ):
            if len(indices) and len(self.languages):
                cosines = self._cosines(indices, tfidf).max(axis=1)
                best = cosines.argmax()
                score = min(float(cosines[best]), 1.0)
                threshold = self.settings.min_likeness * self.typical[best, bucket]
                predictions.append(
                    (str(self.languages[best]), score, bool(score <= threshold))
                )
            else:
                predictions.append((UNDETERMINED, 0.0, not len(indices)))
        return pa.array(
            predictions,
            pa.struct(
                {
                    "lang_pred": pa.string(),
                    "score": pa.float64(),
                    "rejected": pa.bool_(),
                }
            ),
        )

    def decision(self, text: Column | str = "text") -> Column:
        """Return the output columns of `identify` as a single struct, for use in a filter."""
        return map_texts(
            self._identify, text, "lang_pred string, score double, rejected boolean"
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add or replace `lang_pred` (the nearest centroid's language), `score` (its cosine similarity) and `rejected`.

        Reads only `text`, in full, and does not shuffle. A text too far from every centroid is rejected but still
        labelled with the nearest language. Null texts and texts without letters are labelled `und`, score 0 and are
        rejected. A model with no languages labels every text `und` but rejects only null texts and those without
        letters. Ties go to the first language in code point order. All rows and other columns are preserved.
        """
        prediction = self.decision()
        return docs.withColumns(
            {name: prediction[name] for name in ("lang_pred", "score", "rejected")}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        array_names = "languages", "terms", "idf", "centroids", "typical"
        save_arrays(
            spark,
            path,
            asdict(self.settings),
            **{name: getattr(self, name) for name in array_names},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        settings, arrays = load_arrays(spark, path)
        return cls(LanguageSettings(**settings), **arrays)


def _to_sqrt_lengths(points: list[tuple[int, float]]) -> tuple[np.ndarray, np.ndarray]:
    """Convert length buckets to sqrt(length), since a short text's cosine similarity grows in proportion to it."""
    length_buckets, cosines = np.array(points).T
    return np.exp2(length_buckets / 2), cosines
