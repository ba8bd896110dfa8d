"""Test that each corpus pipeline stage removes exactly the bad data injected for that stage."""

import shutil

import pytest
from pyspark.errors import SparkRuntimeException

import corpus_pipeline
from blotter.errors import InputChangedError
from blotter.llm.tables import DOCUMENT_COLUMNS, SCHEMAS, read_table
from blotter.sources.local import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, add_conflicting_columns
from tests.support import collect_rows

SHOUTED, COPY, REWRAPPED, LEAKING, WITH_BOILERPLATE, LONG = range(1000, 1006)
LOW_QUALITY_IDS = range(200, 260)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    generator = TextGenerator(13)
    benchmark_text = generator.text(30)
    boilerplate = generator.text(12)
    texts = {n: "\n".join(generator.text(40) for _ in range(4)) for n in range(200)}
    texts |= {
        n: generator.text(100).upper().replace(" ", "!! ")
        for n in (*LOW_QUALITY_IDS, SHOUTED)
    }
    texts[0] += f"\n{boilerplate}"
    texts |= {
        COPY: texts[1],
        REWRAPPED: generator.edited(texts[2].replace("\n", " "), 1),
        LEAKING: f"{generator.text(70)} {benchmark_text} {generator.text(20)}",
        WITH_BOILERPLATE: f"{boilerplate}\n{generator.text(50)}",
        LONG: generator.text(30_000),
        **dict(enumerate(EDGE_CASE_TEXTS, 2000)),
    }
    docs = [(n, text, None, ["a", "b", None][n % 3], None) for n, text in texts.items()]
    tables = {
        "documents": [*docs, docs[5], (None, "no id", None, None, None)],
        "labels": [*((n, int(n < 200), 0) for n in range(260)), (COPY, None, None)],
        "benchmark": [(1, benchmark_text), (2, None)],
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in tables.items():
        create_local_df(spark, rows, SCHEMAS[name]).write.parquet(
            str(corpus_dir / f"{name}.parquet")
        )
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, data_dir, tmp_path):
    blocks = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    expected_ids = {
        row[0] for row in collect_rows(read_table(spark, data_dir, "documents"))
    }
    removed_ids_by_stage = [
        {SHOUTED, *LOW_QUALITY_IDS},
        {COPY, None},
        {REWRAPPED},
        {LEAKING},
    ]
    for (name, _), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        stage_output, expected_ids = (
            spark.read.parquet(str(tmp_path / name)),
            expected_ids - removed_ids,
        )
        assert stage_output.dtypes == read_table(spark, data_dir, "documents").dtypes
        assert {row[0] for row in collect_rows(stage_output)} == expected_ids, name

    rows = stage_output.collect()
    assert len(rows) == len(expected_ids)
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in rows
    )
    assert ["\n" in row.text for row in rows if row.doc_id == WITH_BOILERPLATE] == [
        False
    ]
    mixed_ids = {doc_id for block in blocks.collect() for doc_id in block.doc_ids}
    assert mixed_ids <= expected_ids and len(mixed_ids) > len(expected_ids) / 2


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_extra_columns(spark, data_dir, name, stage):
    edge_case_docs = read_table(spark, data_dir, "documents").filter(
        "nvl(doc_id, 5) = 5 OR doc_id >= 2000"
    )
    result = stage(spark, add_conflicting_columns(edge_case_docs), data_dir)
    assert result.count() > 0
    assert result.columns == DOCUMENT_COLUMNS or name == corpus_pipeline.STAGES[-1][0]


def test_interrupted_run_resumes_unless_input_changed(
    spark, data_dir, tmp_path, monkeypatch
):
    input_dir = str(shutil.copytree(data_dir, tmp_path / "data"))
    output_dir = str(tmp_path / "output")
    started_stages = []

    def run_filters(*conditions):
        def make_filter_stage(condition):
            return lambda spark, docs, _data_dir: started_stages.append(
                condition
            ) or docs.filter(condition)

        stages = [
            (f"stage_{n}", make_filter_stage(condition))
            for n, condition in enumerate(conditions)
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        started_stages.clear()
        return {
            row.doc_id
            for row in corpus_pipeline.run(spark, input_dir, output_dir).collect()
        }

    with pytest.raises(SparkRuntimeException, match="stopped by the test"):
        run_filters(
            "doc_id < 4", "assert_true(doc_id < 0, 'stopped by the test') IS NULL"
        )
    assert run_filters("doc_id < 4", "doc_id > 1") == {2, 3} and started_stages == [
        "doc_id > 1"
    ]
    assert run_filters("doc_id < 4", "doc_id > 1") == {2, 3} and not started_stages

    new_label = create_local_df(spark, [(LONG, 1, 0)], SCHEMAS["labels"])
    new_label.write.parquet(f"{input_dir}/labels.parquet", mode="append")
    with pytest.raises(InputChangedError, match="another input"):
        run_filters("doc_id < 4", "doc_id > 1")


def test_empty_input(spark, data_dir, tmp_path):
    shutil.copytree(
        data_dir, tmp_path / "data", ignore=shutil.ignore_patterns("documents.*")
    )
    create_local_df(spark, [], SCHEMAS["documents"]).write.parquet(
        f"{tmp_path}/data/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path / "data")).isEmpty()
