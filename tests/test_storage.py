from __future__ import annotations

import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import explode, expr, lit

from chartverse.plans.catalog import import_catalog
from chartverse.scratch import scratch_path
from chartverse.session import stream_defaults, apply_default_settings
from chartverse.sources.snapshots import MissingTableError
from tests.compare import collect_tuples
from tests.tables import make_df, track


def test_table_can_be_overwritten_from_its_own_snapshot(spark, workspace):
    table = workspace.snapshot("numbers").publish(spark.range(4))
    original_df = table.read()
    table.publish(original_df.filter("id > 1"))
    assert collect_tuples(table.read()) == [(2,), (3,)]
    assert original_df.count() == 4


def test_failed_write_is_not_committed_and_does_not_block_later_writes(
    spark, workspace
):
    table = workspace.snapshot("numbers")
    failing_df = spark.range(8, numPartitions=4).select(
        expr("IF(id = 7, raise_error('lost'), id) AS id")
    )
    with pytest.raises(Exception, match="lost"):
        table.publish(failing_df)
    with pytest.raises(MissingTableError):
        table.read()

    table.publish(spark.range(1))
    with pytest.raises(Exception, match="lost"):
        table.publish(failing_df)
    assert collect_tuples(table.read()) == [(0,)]
    assert table.publish(spark.range(2)).read().count() == 2


def test_partitions_are_overwritten_and_read_independently(spark, workspace):
    table = workspace.partitioned("parts", "part")
    table.publish(
        spark.sql("VALUES ('a', 1), ('007', 2), ('b/c', 3) AS rows(part, value)")
    )
    files_before = table.read("007").inputFiles()
    table.commit_partitions(
        table.stage(spark.sql("SELECT 'a' AS part, 4 AS value"), always=["blank"])
    )

    assert collect_tuples(table.read()) == [("007", 2), ("a", 4), ("b/c", 3)]
    assert sorted(table.partitions()) == ["007", "a", "b/c", "blank"]
    assert table.read("007").inputFiles() == files_before and all(
        "part=007" in file for file in files_before
    )
    assert table.read("blank").isEmpty() and table.read("absent").columns == [
        "part",
        "value",
    ]


def test_upserts_ignore_replayed_batches_and_survive_compaction(spark, workspace):
    table = workspace.keyed("keyed", ["key"])
    table.max_folders = 3
    expected = {}
    for batch_id, keys in enumerate([["a", None], ["b"], [None, "b"], ["c"], ["a"]]):
        batch_df = spark.range(1).select(
            explode(lit(keys)).alias("key"), lit(batch_id).alias("value")
        )
        table.upsert(batch_df, batch_id)
        table.upsert(batch_df.withColumn("value", lit(-1)), batch_id)
        expected |= dict.fromkeys(keys, batch_id)
        assert dict(actual := collect_tuples(table.read())) == expected and len(
            actual
        ) == len(expected)
        assert len(table.current().folders) <= 3


def test_small_upserts_do_not_rewrite_large_table(spark, workspace):
    table = workspace.keyed("keyed", ["id"])
    table.max_folders = 3
    base_df = spark.range(20_000, numPartitions=1).selectExpr(
        "id", "md5(string(id)) AS value"
    )
    [base_folder] = table.publish(base_df).current().folders
    for batch_id in range(6):
        table.upsert(
            spark.sql(f"SELECT {batch_id % 2}L AS id, '{batch_id}' AS value"), batch_id
        )
    assert table.current().folders[0] == base_folder
    assert collect_tuples(table.read().filter("id < 2")) == [(0, "4"), (1, "5")]


def test_csv_catalog_round_trips_special_values(spark, workspace):
    names = [
        None,
        "",
        " a ",
        '"',
        '""',
        'a"b,c',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\r",
        "\t",
        "NA",
        "null",
        "#a",
        "é",
        "\N{BOM}a",
        "a\0b",
        "uri",
    ]
    tracks_df = make_df(
        spark, "catalog_tracks", [track(name, name, name) for name in names]
    )
    import_catalog(workspace, tracks_df)
    assert collect_tuples(
        workspace.catalog.read("old"), *tracks_df.columns
    ) == collect_tuples(tracks_df)

    written_names = []
    for file in Path(workspace.catalog.path).glob("dataset=old/*.csv"):
        assert file.read_bytes().startswith(
            b"uri,artist_names,track_name,search_term\n"
        )
        with file.open(encoding="utf-8", newline="") as csv_file:
            written_names += [row["track_name"] for row in csv.DictReader(csv_file)]
    assert sorted(written_names) == sorted(name or "" for name in names)


def test_catalog_with_mismatched_header_is_rejected(workspace):
    partition_dir = Path(workspace.catalog.path, "dataset=old")
    partition_dir.mkdir(parents=True)
    (partition_dir / "edited.csv").write_text(
        "uri,track_name,artist_names,search_term\nu,Song,Artist,x\n"
    )
    with pytest.raises(Exception, match="header"):
        workspace.catalog.read("old").collect()


def test_scratch_path_uses_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch_path(spark, "work")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "work")


def test_default_settings_do_not_override_explicit_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.columnarReaderBatchSize", "7")
    assert (
        apply_default_settings(session).conf.get(
            "spark.sql.parquet.columnarReaderBatchSize"
        )
        == "7"
    )
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_stream_defaults_are_reverted_on_exit(spark):
    with stream_defaults(spark):
        assert (
            spark.conf.get("spark.sql.streaming.noDataMicroBatches.enabled") == "false"
        )
    assert spark.conf.get("spark.sql.streaming.noDataMicroBatches.enabled") == "true"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
