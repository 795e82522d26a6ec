"""Jobs that run the operators on the full tables of a data directory, using the corpus preparation settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from tunemesh.llm.bpe import decode_documents, encode_documents
from tunemesh.llm.embedding_dedup import IndexSettings, find_near_duplicate_vectors
from tunemesh.llm.fingerprints import (
    RADIUS,
    count_near_duplicates,
    fingerprint_documents,
)
from tunemesh.llm.hamming import as_hex
from tunemesh.llm.language import LanguageModel, LanguageSettings
from tunemesh.llm.licenses import scan_licenses
from tunemesh.llm.mixing import MixSettings, mix_sources, word_count
from tunemesh.llm.packing import (
    PackingSettings,
    pack_documents,
    unpack_segments,
    write_matrices,
)
from tunemesh.llm.quality import QualityModel, QualitySettings
from tunemesh.llm.simhash_dedup import (
    MAX_DISTANCE,
    SHINGLE_WORDS,
    find_near_duplicate_groups,
)
from tunemesh.llm.tables import read_table
from tunemesh.llm.token_counts import count_tokens
from tunemesh.llm.vocabulary import DEFAULT_TOKENIZER
from tunemesh.workspace import materialize, scratch_folder, ensure_parallelism

TOKEN_LIMIT = 2048
MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
MIX_SETTINGS = MixSettings(scale=1.5, max_copies=2)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "documents"), "doc_id")


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def packed_token_ids(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    tokenizer: str = DEFAULT_TOKENIZER,
    packing: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Write token ids to `packed_matrices` for training, and return the location of each document segment."""
    path = f"{output or scratch_folder(spark, 'packing')}/packed_matrices"
    matrices = write_matrices(
        pack_documents(_read_documents(spark, data_dir), tokenizer, packing), path
    )
    return (
        unpack_segments(matrices).withColumn("ids_sha256", sha2("ids", 256)).drop("ids")
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = DEFAULT_TOKENIZER,
    limit: int = TOKEN_LIMIT,
) -> DataFrame:
    """Count the bytes and tokens of every document, and flag those that exceed a context length of `limit` tokens."""
    counts = count_tokens(_read_documents(spark, data_dir), tokenizer)
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    mix: MixSettings = MIX_SETTINGS,
) -> DataFrame:
    """Mix the sources with `weights` assigned round-robin, and report how many words each document contributes."""
    doc_sizes = materialize(
        _read_documents(spark, data_dir).select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    mixture = mix_sources(doc_sizes, weights, mix, size=col("size"))
    return mixture.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "expected",
        "copies",
    )


def document_languages(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    language: LanguageSettings = LanguageSettings(),
) -> DataFrame:
    """Train a language classifier on 75% of the documents, save it as `language_model`, and classify every document."""
    is_held_out = _fold_id(4) == 2
    model = LanguageModel.fit(
        read_table(spark, data_dir, "documents").where(~is_held_out), language
    )
    model.save(spark, f"{output or scratch_folder(spark, 'language')}/language_model")
    predictions = model.identify(_read_documents(spark, data_dir))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def document_fingerprints(
    spark: SparkSession, data_dir: str, *, radius: int = RADIUS
) -> DataFrame:
    """Fingerprint every document, and count the other documents within a Hamming distance of `radius`."""
    fingerprints = materialize(
        fingerprint_documents(_read_documents(spark, data_dir)).select(
            "doc_id", "fingerprint"
        )
    )
    return count_near_duplicates(fingerprints, radius).withColumn(
        "fingerprint", as_hex("fingerprint")
    )


def simhash_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking shingle fingerprints at most `max_distance` bits apart."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words, max_distance
    )
    return groups.withColumn("fingerprint", as_hex("fingerprint"))


def embedding_groups(
    spark: SparkSession, data_dir: str, *, index: IndexSettings = IndexSettings()
) -> DataFrame:
    """Group near-duplicate embeddings by cosine similarity, and flag the representative to keep from each group."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), index)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer: str = DEFAULT_TOKENIZER
) -> DataFrame:
    """Encode and decode every document, and return digests of the token ids and decoded text for comparing runs."""
    decoded = decode_documents(
        encode_documents(_read_documents(spark, data_dir), tokenizer), tokenizer
    )
    return decoded.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    min_quality: float = MIN_QUALITY,
    quality: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Train a quality classifier on 80% of the labels, save it as `quality_model`, and score every document."""
    is_held_out = _fold_id(5) == 0
    train_labels = read_table(spark, data_dir, "labels").where(~is_held_out)
    model = QualityModel.fit(
        read_table(spark, data_dir, "documents"), train_labels, quality
    )
    model.save(spark, f"{output or scratch_folder(spark, 'quality')}/quality_model")
    predicted = (col("score") >= min_quality).cast("int").alias("predicted")
    return model.score(_read_documents(spark, data_dir)).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, their most restrictive category, and the ids of matching sentences."""
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id", "licenses", "category", "sentence_ids"
    )


JOBS = (
    quality_scores,
    document_languages,
    license_findings,
    document_fingerprints,
    simhash_groups,
    embedding_groups,
    source_mix,
    token_counts,
    bpe_round_trip,
    packed_token_ids,
)
