"""Test each corpus pipeline stage by comparing its output with its input."""

import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_encode,
    reference_decode,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tunemesh.cli import build_parser, job_settings
from tunemesh.llm import jobs
from tunemesh.llm.tables import read_table
from tunemesh.llm.vocabulary import DEFAULT_TOKENIZER
from tunemesh.workspace import materialize


def words(rows: list) -> int:
    return sum(len(row.text.split()) for row in rows)


def test_each_stage_processes_previous_stage_output(spark, sample, monkeypatch):
    stage_inputs = []

    def capture_input(stage):
        return lambda session, docs, sf_dir: stage_inputs.append(docs) or stage(
            session, docs, sf_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    result_df = corpus_pipeline.run_pipeline(spark, sample)
    assert all(docs.dtypes == stage_inputs[0].dtypes for docs in stage_inputs)
    raw, quality_filtered, language_filtered, deduplicated, mixed = (
        docs.collect() for docs in stage_inputs
    )
    assert (
        set(raw)
        > set(quality_filtered)
        >= set(language_filtered)
        > set(deduplicated)
        >= set(mixed)
    )

    quality_labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample, "labels")
    }
    label_counts = Counter(quality_labels.values())
    retained_counts = Counter(
        quality_labels.get(row.doc_id) for row in language_filtered
    )
    assert (
        retained_counts[1] > 0.98 * label_counts[1]
        and retained_counts[0] < 0.05 * label_counts[0]
    )
    assert (
        len({row.text for row in deduplicated})
        == len(deduplicated)
        > 0.95 * len({row.text for row in language_filtered})
    )
    assert (
        words(mixed) == pytest.approx(1.5 * words(deduplicated), rel=0.02)
        and max(Counter(mixed).values()) == 2
    )
    token_ids = reference_encode(DEFAULT_TOKENIZER, [row.text for row in mixed])
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in reference_decode(DEFAULT_TOKENIZER, token_ids)
    ]
    assert_same_rows(
        result_df,
        zip(
            [row.doc_id for row in mixed],
            token_ids,
            map(len, token_ids),
            digests,
            strict=True,
        ),
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, sample, name, stage):
    sample_df = read_table(spark, sample, "documents").where("doc_id < 60")
    long_text = sample_df.orderBy("n_chars").tail(1)[0].text * 40
    edge_case_df = documents(
        spark,
        [*enumerate(EDGE_CASE_TEXTS, 5000), (None, "no id"), *[(6000, long_text)] * 2],
    )
    docs = materialize(with_conflicting_columns(sample_df.union(edge_case_df)))
    result_df = materialize(stage(spark, docs, sample))
    if stage is corpus_pipeline.encode:
        assert_same_rows(result_df.select("doc_id"), docs.select("doc_id"))
    else:
        retained_rows = set(result_df.collect())
        assert (
            result_df.dtypes == docs.dtypes
            and len(retained_rows) > 40
            and retained_rows <= set(docs.collect())
        )
    if stage is corpus_pipeline.keep_known_languages:
        assert result_df.where("doc_id IN (5000, 5001, 5002, 5005)").isEmpty()
    assert stage(spark, docs.limit(0), sample).collect() == []


def test_each_job_has_cli_command_with_matching_defaults():
    parser = build_parser(jobs.JOBS)
    for job in jobs.JOBS:
        assert job_settings(parser.parse_args([job.__name__])) == (
            job.__kwdefaults__ or {}
        )
