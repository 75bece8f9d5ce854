"""Tests that each corpus pipeline stage produces the expected output, including on edge cases."""

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import create_documents_df, create_df, make_edge_case_rows, prose
from tillroll.llm import decontamination
from tillroll.llm.steps import stored


def write_benchmark(spark, folder):
    benchmark_df = create_df(
        spark, [(1, prose("item", 30, 30))], item_id=pa.int64(), text=pa.string()
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_removes_expected_rows(spark, tmp_path):
    write_benchmark(spark, tmp_path)
    footer = prose("footer", 20)
    rows = make_edge_case_rows(20_000) + [
        (1, f"{prose(1, 80)}\n{footer}", "a"),
        (2, f"{prose(2, 80)}\n{footer}!", "b"),
        (3, f"{prose(1, 80)}\n{footer}", "b"),
        (4, prose(2, 80).replace(" ", "  "), "a"),
        (5, f"{prose(5, 40)} {prose('item', 30, 30)} {prose(-5, 40)}", "a"),
        (6, "buy now " * 50, "b"),
    ]
    docs = create_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    input_dtypes, results = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, str(tmp_path)))
        results.append(docs.orderBy(F.asc_nulls_last("doc_id")).collect())
        assert docs.dtypes == input_dtypes or stage is corpus_pipeline.mix_sources

    assert [[row.doc_id for row in result] for result in results[:4]] == [
        [1, 2, 3, 4, 5, 904, 905, 905, 906, 906, None],
        [1, 2, 4, 5, 904, 905, 905, 906, 906, None],
        [1, 2, 5, 904, 905, 906, 906, None],
        [1, 2, 904, 905, 906, 906, None],
    ]
    assert (results[1][1].text, results[1][1].n_chars) == (
        prose(2, 80),
        len(prose(2, 80)),
    )
    assert sorted(row.copy for row in results[4] if row.doc_id == 1) == [1, 2, 3]


def test_removes_paraphrased_leaks_using_latent_search(spark, tmp_path, monkeypatch):
    bases = []
    original_latent_basis = decontamination.latent_basis

    def record_basis(*args):
        bases.append(original_latent_basis(*args))
        return bases[-1]

    monkeypatch.setattr(decontamination, "latent_basis", record_basis)
    write_benchmark(spark, tmp_path)
    paraphrase = " ".join(
        "other" if pos % 5 == 0 else word
        for pos, word in enumerate(prose("item", 30, 30).split())
    )
    docs = create_documents_df(
        spark, [(1, f"{prose(1, 40)} {paraphrase}"), (2, prose(2, 80))]
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.remove_benchmark_leaks(
            spark, docs, str(tmp_path)
        ).collect()
    ] == [2]
    assert len(bases) == 1


def test_stages_handle_null_and_blank_texts(spark, tmp_path):
    write_benchmark(spark, tmp_path)
    docs = create_documents_df(
        spark, [(1, None, None), (2, "", "a"), (None, " \n", "a")]
    )
    assert [
        stage(spark, docs, str(tmp_path)).count() for _, stage in corpus_pipeline.STAGES
    ] == [0, 3, 1, 3, 0]


def test_handles_empty_corpus(spark, tmp_path):
    write_benchmark(spark, tmp_path)
    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
