"""Tests for file I/O, shared storage and versioned tables."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from blotter.cli import main
from blotter.errors import StorageError
from blotter.sources.files import (
    read_csv,
    write_csv,
    is_write_complete,
    read_parquet,
    write_parquet,
    write_text_file,
)
from blotter.sources.local import create_local_df
from blotter.sources.storage import materialize, resolve_output_dir, get_checkpoint_dir
from blotter.sources.tables import COLUMN_TYPES, read_table, get_table_path
from blotter.sources.versioned import VersionedTable
from tests.support import BOM, NBSP, assert_same_rows, collect_rows


@pytest.mark.parametrize("name", COLUMN_TYPES)
def test_declared_schema_matches_parquet_schema(spark, small_dir, name):
    parquet_df = read_parquet(spark, get_table_path(small_dir, name))
    assert read_table(spark, small_dir, name).dtypes == parquet_df.dtypes


def test_csv_round_trip_is_lossless(spark, tmp_path):
    rng = random.Random(2)
    alphabet = ["a", "é", " ", ",", '"', "\\", "\n", "\r", "\t", "#", "\x00", NBSP, BOM]
    rows = [
        ("".join(rng.choices(alphabet, k=rng.randint(1, 6))), rng.uniform(-1e9, 1e9))
        for _ in range(3000)
    ]
    rows += [(None, 1e-300), ("NULL", None), ("name", 0.1), ("x" * 100_000, 2.0)]
    input_df = create_local_df(spark, rows, "name string, total double")
    for _ in range(2):
        write_csv(input_df, str(tmp_path))
    assert_same_rows(
        read_csv(spark, str(tmp_path), input_df.schema, line_breaks=True), rows, 0
    )


def test_read_csv_infers_types_with_custom_null_value(spark, tmp_path):
    csv_path = tmp_path / "victims.csv"
    csv_path.write_bytes(f"{BOM}Area,Victims\r\nA,1\r\nB,NULL\r\n\r\n".encode())
    assert read_csv(spark, str(csv_path)).dtypes == [
        ("Area", "string"),
        ("Victims", "string"),
    ]
    typed_df = read_csv(spark, str(csv_path), null_value="NULL")
    assert collect_rows(typed_df) == [("A", 1), ("B", None)]


def test_read_csv_rejects_mismatched_column_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n2,1\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_csv(spark, str(tmp_path), "x int, y int").collect()


def test_write_parquet_overwrites_all_partitions(spark, tmp_path):
    for rows in ([("a", 2001), ("b", 2002)], [("c", 2002), ("d", None)]):
        write_parquet(
            create_local_df(spark, rows, "state string, year int"),
            str(tmp_path),
            ["year"],
        )
    assert is_write_complete(spark, str(tmp_path))
    assert_same_rows(read_parquet(spark, str(tmp_path)), rows)


def test_write_text_file_overwrites_with_sorted_lines(spark, tmp_path):
    schema = "section int, position int, line string"
    for rows in (
        [(1, 1, "old " * 50)],
        [(2, 1, "ç"), (1, 10, "b"), (1, 2, "a"), (1, 3, "")],
    ):
        write_text_file(
            create_local_df(spark, rows, schema), str(tmp_path / "report.txt")
        )
    assert (tmp_path / "report.txt").read_text(encoding="utf-8") == "a\n\nb\nç\n"


def test_output_dir_defaults_to_unique_path_under_checkpoint_dir(spark):
    assert resolve_output_dir(spark).startswith(get_checkpoint_dir(spark))
    assert resolve_output_dir(spark) != resolve_output_dir(spark)
    assert resolve_output_dir(spark, "somewhere") == "somewhere"


def test_materialized_df_is_unaffected_by_source_overwrite(spark, tmp_path):
    write_parquet(spark.range(5), str(tmp_path))
    materialized_df = materialize(read_parquet(spark, str(tmp_path)))
    write_parquet(spark.range(1), str(tmp_path))
    assert materialized_df.count() == 5


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_versioned_table_starts_empty_and_can_be_reopened(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    assert not table.exists()
    assert table.read().collect() == []
    with pytest.raises(StorageError, match="no table"):
        VersionedTable(spark, str(tmp_path)).read()
    table.replace(spark.range(2), notes={"source": "first"})
    table.append(spark.range(5, 6))

    reopened = VersionedTable(spark, str(tmp_path))
    assert reopened.version.notes == {"source": "first"}
    assert_same_rows(reopened.read(), [(0,), (1,), (5,)])
    assert_same_rows(reopened.last_written(), [(5,)])


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(2))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stop')) AS id")
        )
    assert VersionedTable(spark, str(tmp_path), "id bigint").read().count() == 2


def test_batch_id_out_of_sync_with_table_version_is_rejected(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    for _ in range(2):
        table.append(spark.range(1))
    assert (table.awaits(1), table.awaits(2)) == (False, True)
    for batch_id in (0, 3):
        with pytest.raises(StorageError, match="do not belong together"):
            table.awaits(batch_id)


def test_concurrent_writer_is_rejected(spark, tmp_path):
    writer_a, writer_b = (
        VersionedTable(spark, str(tmp_path), "id bigint") for _ in range(2)
    )
    writer_a.replace(spark.range(1))
    with pytest.raises(StorageError):
        writer_b.replace(spark.range(2))


def test_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("blotter.sources.versioned.MAX_PARTS", 2)
    table = VersionedTable(spark, str(tmp_path), "id bigint", lambda df: df.distinct())
    for _ in range(3):
        table.append(spark.range(1))
    assert len(table.version.parts) == 2
    assert table.read().count() == 2
    assert all((Path(tmp_path) / part).is_dir() for part in table.version.parts)


def test_cleanup_deletes_only_superseded_parts_from_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("blotter.sources.versioned.GRACE_VERSIONS", 1)
    VersionedTable(spark, str(tmp_path), "id bigint").replace(spark.range(1))
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    for write_fn in (
        table.replace,
        table.replace,
        table.append,
        table.append,
        table.append,
    ):
        write_fn(spark.range(1))
    part_versions = sorted(
        int(part.name.split("-")[1]) for part in tmp_path.glob("rows-*")
    )
    assert part_versions == [0, 2, 3, 4, 5]
    assert table.read().count() == 4


def test_expired_parts_from_all_runs_are_listed_but_not_deleted(
    spark, tmp_path, capsys
):
    for method in ("replace", "replace", "append", "replace"):
        getattr(VersionedTable(spark, str(tmp_path), "id bigint"), method)(
            spark.range(1)
        )
    (tmp_path / "rows-0000000004-underway").mkdir()
    part_paths = sorted(map(str, tmp_path.glob("rows-*")))
    assert (
        VersionedTable(spark, str(tmp_path)).expired_parts(kept_versions=2)
        == part_paths[:1]
    )
    assert main(["expired", str(tmp_path), "--keep", "1"]) == 0
    assert capsys.readouterr().out.split() == part_paths[:3]
    assert sorted(map(str, tmp_path.glob("rows-*"))) == part_paths
