"""Test the corpus pipeline, both per stage and end to end."""

import hashlib
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr

import corpus_pipeline
from tests.llm import brute_force, samples
from tillwatch.llm import queries
from tillwatch.llm.fingerprints import fingerprint_documents
from tillwatch.llm.frames import materialize


def run_stages(spark, docs, data_dir) -> list[list]:
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, data_dir), name)
        assert docs.dtypes == input_dtypes or stage is corpus_pipeline.tokenize
        outputs.append(docs.collect())
    return outputs


def test_each_stage_processes_previous_stage_output(spark, small_dir):
    docs = queries.read(spark, small_dir)
    filtered, trimmed, deduped, mixed, tokenized = run_stages(spark, docs, small_dir)

    labels = dict(
        queries.read(spark, small_dir, "labels").select("doc_id", "quality").collect()
    )
    assert {row.doc_id for row in filtered} & set(labels) == {
        i for i in labels if labels[i]
    }
    assert all(row.n_chars == len(row.text) > 0 for row in trimmed)
    assert (
        0.8
        < sum(row.n_chars for row in trimmed) / sum(row.n_chars for row in filtered)
        < 1
    )
    groups = brute_force.jaccard_groups(
        [(row.doc_id, row.text) for row in trimmed], 5, "0.8"
    )
    assert set(deduped) == {
        row for row in trimmed if row.doc_id in {group[2] for group in groups}
    }
    assert set(mixed) < set(deduped) and len(mixed) == pytest.approx(
        len(deduped), rel=0.25
    )

    encode = brute_force.published_tokenizer().encode_ordinary
    assert sorted(
        (row.doc_id, row.token_ids, row.decoded_sha256) for row in tokenized
    ) == sorted(
        (row.doc_id, encode(row.text), hashlib.sha256(row.text.encode()).hexdigest())
        for row in mixed
    )
    assert sorted(corpus_pipeline.run(spark, small_dir).collect()) == sorted(tokenized)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_each_stage_handles_edge_case_rows(spark, small_dir, stage):
    docs = queries.read(spark, small_dir)
    labels = queries.read(spark, small_dir, "labels")
    good_rows = (
        docs.join(labels, "doc_id").where("quality = 1").orderBy("doc_id").take(12)
    )
    texts = [
        *samples.EDGE_CASE_TEXTS,
        *(row.text for row in good_rows),
        good_rows[0].text * 300,
    ]
    rows = [(n or None, text, None, None, None) for n, text in enumerate(texts)] * 2
    edge_df = samples.with_conflicting_columns(
        spark.createDataFrame(rows, docs.schema).coalesce(2)
    )
    # Add near-duplicates, deliberately corrupted with an invalid UTF-8 byte.
    edge_df = edge_df.union(edge_df.withColumn("text", expr("text || string(X'FF')")))
    samples.assert_conflicting_columns_preserved(
        stage(spark, edge_df, small_dir).collect()
    )


def test_empty_input_returns_empty_output(spark, small_dir):
    assert (
        run_stages(spark, queries.read(spark, small_dir).limit(0), small_dir)
        == [[]] * 5
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.source_mix,
        queries.without_repeated_lines,
        queries.shard_manifest,
        lambda spark, data_dir: fingerprint_documents(queries.read(spark, data_dir)),
    ],
)
def test_sql_operators_run_entirely_in_jvm(
    spark, small_dir, monkeypatch, capsys, query
):
    def explain_and_write(writer, path, write=DataFrameWriter.parquet):
        writer._df.explain()
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    query(spark, small_dir).explain()
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
