"""From raw documents to token ids: filter by quality and language, drop near duplicates, mix the sources, encode.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <output folder>

Each stage takes the session, the previous stage's output and the data directory, and fits any model it needs on its
input. All stages except the last preserve the input schema, including extra columns. Empty input yields empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tunemesh.llm.bpe import decode_documents, encode_documents
from tunemesh.llm.jobs import MIN_QUALITY, MIX_SETTINGS, SOURCE_WEIGHTS
from tunemesh.llm.language import LanguageModel
from tunemesh.llm.mixing import mix_sources, repeat_rows
from tunemesh.llm.quality import QualityModel
from tunemesh.llm.simhash_dedup import drop_near_duplicates
from tunemesh.llm.tables import read_table
from tunemesh.session import build_session
from tunemesh.workspace import materialize_step, ensure_parallelism, temporary_tables


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the `labels` table and drop documents scoring below `MIN_QUALITY`.

    If no document is labelled, all are kept. Null and empty texts are scored by the model's bias alone.
    Duplicate rows are either all kept or all dropped.
    """
    model = QualityModel.fit(docs, read_table(spark, sf_dir, "labels"))
    return ensure_parallelism(docs, "doc_id").where(model.probability() >= MIN_QUALITY)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is too far from every language labelled in `lang`.

    Predictions use only the text, so a document with a null `lang` can be kept. `lang` is not modified.
    """
    return ensure_parallelism(docs, "doc_id").where(
        ~LanguageModel.fit(docs).decision()["rejected"]
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest `doc_id`. Null and blank texts form one group."""
    return drop_near_duplicates(ensure_parallelism(docs, "doc_id"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights, emitting 0 to 2 copies of each document. Documents with no words are dropped."""
    mix_input_df = ensure_parallelism(docs, "doc_id").select(
        "doc_id", "source", "text", struct("*").alias("document")
    )
    return repeat_rows(
        mix_sources(mix_input_df, SOURCE_WEIGHTS, MIX_SETTINGS).select(
            "document", "copies"
        )
    ).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return `doc_id`, `token_ids`, `n_tokens` and the SHA-256 of the decoded text.

    A document sampled twice produces two rows. A null text produces no token ids.
    """
    decoded_df = decode_documents(encode_documents(ensure_parallelism(docs, "doc_id")))
    return decoded_df.selectExpr(
        "doc_id",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(text, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding_and_decoding", encode),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_step(spark, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    session = build_session("corpus pipeline")
    with temporary_tables(session):
        run_pipeline(session, arguments.data).write.parquet(arguments.output)
