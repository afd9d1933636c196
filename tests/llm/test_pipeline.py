"""End-to-end and per-stage tests for the corpus pipeline, from documents to token ids."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm import test_line_dedup, test_simhash
from tests.llm.made_up_corpus import EDGE_CASE_ROWS, sort_rows
from zonecast.llm import queries


def texts_of(docs):
    return sort_rows(docs.select("doc_id", "text").collect())


def test_pipeline_applies_every_stage(spark, sample_dir, sample_rows, monkeypatch):
    results, materialize = [], corpus_pipeline.written
    monkeypatch.setattr(
        corpus_pipeline,
        "written",
        lambda df: results.append(materialize(df)) or results[-1],
    )
    corpus_pipeline.run(spark, sample_dir)
    schema = queries.read_table(spark, sample_dir, "documents").schema
    assert [df.schema for df in results[:-1]] == [schema] * 4
    filtered, line_deduped, near_deduped, decontaminated, decoded = map(
        texts_of, results
    )

    labels = queries.read_table(spark, sample_dir, "labels").collect()
    assert set(filtered) < set(sample_rows)
    assert sum(
        (row.doc_id in dict(filtered)) == row.quality for row in labels
    ) >= 0.98 * len(labels)
    assert line_deduped == [
        row for row in test_line_dedup.brute_force(filtered) if row[1].strip()
    ]
    keep_ids = {keep_id for _, _, keep_id in test_simhash.brute_force(line_deduped)}
    assert (
        near_deduped
        == [row for row in line_deduped if row[0] in keep_ids]
        != line_deduped
    )
    items = [
        row.text for row in queries.read_table(spark, sample_dir, "benchmark").collect()
    ]
    assert set(decontaminated) < set(near_deduped) and len(decontaminated) > 0.9 * len(
        near_deduped
    )
    assert not any(item in text for _, text in decontaminated for item in items)
    assert decoded == decontaminated


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, sample_dir, odd_docs, name, stage
):
    extra_columns = {"lang": "string", "source": "string", "n_chars": "long"}
    docs = odd_docs.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in extra_columns.items()}
    )
    result = stage(spark, docs, sample_dir)
    assert 0 < len(result.collect()) <= len(EDGE_CASE_ROWS)
    assert name == "byte_level_bpe" or result.dtypes == docs.dtypes
    assert stage(spark, docs.limit(0), sample_dir).collect() == []
