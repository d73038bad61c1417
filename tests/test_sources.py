"""Tests for lake writes, table definitions, validation, landed files and scratch space."""

from __future__ import annotations

import json
import tempfile
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, concat, lit, raise_error, repeat

from cardlake.errors import DataQualityError, MissingDataError, SchemaError
from cardlake.operators.validation import check_columns, validate
from cardlake.sources import folders, scratch
from cardlake.sources.inputs import read_input
from cardlake.sources.landed import is_single_json_value, read_landing_folder
from cardlake.tables import STAGED_CARDS, Table
from tests.building import make_date, write_landed_files, make_landed_file, create_df
from tests.comparing import assert_rows

UNPARTITIONED_TABLE = Table(
    "test",
    "whole",
    "id string not null, seen date, value double not null",
    key=("id", "seen"),
)
PARTITIONED_TABLE = replace(UNPARTITIONED_TABLE, name="dated", partition_by=("seen",))
MULTI_LOAD_TABLE = replace(PARTITIONED_TABLE, name="shared", by_load=True)


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, UNPARTITIONED_TABLE.ddl, values)


def test_table_definition_requires_columns():
    with pytest.raises(SchemaError):
        Table("test", "hollow", " ")


def test_schema_mismatch_reports_columns_and_writes_nothing(lake, rows):
    invalid_df = rows().drop("id").withColumns({"extra": lit(1), "value": lit("text")})
    with pytest.raises(
        SchemaError,
        match=r"missing .*'id'.*unexpected .*'extra'.*wrongly typed .*'value'",
    ):
        lake.replace_partitions(PARTITIONED_TABLE, invalid_df)
    assert not lake.exists(PARTITIONED_TABLE)
    assert check_columns(
        rows().select("value", "id", "seen"), UNPARTITIONED_TABLE
    ).columns == ["id", "seen", "value"]


def test_required_columns_reject_null_and_nan(rows):
    validate(rows(("a", None, 1.0)), UNPARTITIONED_TABLE)
    with pytest.raises(DataQualityError, match="'id': 1, 'value': 2"):
        validate(
            rows((None, None, float("nan")), ("a", None, None)), UNPARTITIONED_TABLE
        )


def test_reading_missing_table_raises(spark, lake):
    for read in (
        lambda: lake.read(UNPARTITIONED_TABLE),
        lambda: lake.read_latest(PARTITIONED_TABLE),
    ):
        with pytest.raises(MissingDataError):
            read()
    with pytest.raises(MissingDataError):
        read_input(spark, lake.root, STAGED_CARDS)


def test_failed_replace_preserves_existing_table(lake, rows):
    existing_df = lake.replace(UNPARTITIONED_TABLE, rows(("a", make_date(0), 1.0)))
    with pytest.raises(Exception, match="stopped"):
        lake.replace(
            UNPARTITIONED_TABLE,
            existing_df.withColumn("id", raise_error("stopped").cast("string")),
        )
    assert_rows(lake.read(UNPARTITIONED_TABLE), [("a", make_date(0), 1.0)])
    assert_rows(
        lake.replace(
            UNPARTITIONED_TABLE, existing_df.withColumn("value", col("value") + 1)
        ),
        [("a", make_date(0), 2.0)],
    )


def test_only_written_or_covered_partitions_are_replaced(lake, rows):
    lake.replace_partitions(
        PARTITIONED_TABLE,
        rows(
            *(
                ("old", partition_date, 1.0)
                for partition_date in (make_date(0), make_date(1), make_date(2), None)
            )
        ),
    )
    lake.replace_partitions(
        PARTITIONED_TABLE,
        rows(("new", make_date(1), 2.0)),
        covering=[(make_date(1),), (make_date(2),), (make_date(3),), (None,)],
    )
    assert_rows(
        lake.read(PARTITIONED_TABLE),
        [("old", make_date(0), 1.0), ("new", make_date(1), 2.0)],
    )
    assert lake.partitions(PARTITIONED_TABLE) == [(make_date(0),), (make_date(1),)]
    assert_rows(lake.read_latest(PARTITIONED_TABLE), [("new", make_date(1), 2.0)])


def test_loads_in_same_partition_are_replaced_independently(lake, rows):
    for load_id, value in [("one", 1.0), ("two", 2.0), ("two", 3.0)]:
        lake.replace_partitions(
            MULTI_LOAD_TABLE, rows((load_id, make_date(0), value)), load_id
        )
    assert_rows(
        lake.read(MULTI_LOAD_TABLE),
        [("one", make_date(0), 1.0), ("two", make_date(0), 3.0)],
    )
    lake.replace_partitions(MULTI_LOAD_TABLE, rows(), "two", covering=[(make_date(0),)])
    assert_rows(lake.read(MULTI_LOAD_TABLE), [("one", make_date(0), 1.0)])


def test_append_adds_only_missing_keys(lake, rows):
    lake.append_missing(
        PARTITIONED_TABLE, rows(("a", make_date(0), 1.0), (None, make_date(0), 1.0))
    )
    lake.append_missing(
        PARTITIONED_TABLE,
        rows(
            ("a", make_date(0), 9.0),
            (None, make_date(0), 9.0),
            ("a", make_date(1), 2.0),
        ),
    )
    assert_rows(
        lake.read(PARTITIONED_TABLE),
        [("a", make_date(0), 1.0), (None, make_date(0), 1.0), ("a", make_date(1), 2.0)],
    )


def test_append_ignores_uncommitted_files_from_interrupted_append(lake, rows):
    df = rows(("a", make_date(0), 1.0))
    df.write.partitionBy("seen").parquet(
        f"{lake.path(PARTITIONED_TABLE)}/_temporary/0/task_1_0001_m_000000"
    )
    lake.append_missing(PARTITIONED_TABLE, df)
    assert_rows(lake.read(PARTITIONED_TABLE), df)


def test_read_prunes_unrequested_partitions(lake, rows):
    lake.replace_partitions(
        PARTITIONED_TABLE, rows(("a", make_date(0), 1.0), ("b", make_date(1), 2.0))
    )
    for file in Path(lake.path(PARTITIONED_TABLE), f"seen={make_date(0)}").glob(
        "part-*"
    ):
        file.write_text("corrupted on purpose, for the test")
    assert_rows(
        lake.read(PARTITIONED_TABLE, [(make_date(1),)]), [("b", make_date(1), 2.0)]
    )


def test_read_landing_folder_returns_all_files_unchanged(spark, tmp_path):
    files = {
        "2025-01-06/a.json": '["é😀"]\r\n',
        "k=v/second try/1+1 100% é.json": "{}",
        "2025-01-06/void é.json": "",
    }
    files |= {
        "2025-01-06/_x.json": '["é"]',
        "2025-01-06/.x.json": "[1]",
        "_retry/+y.json": "+",
        "_metadata.json": "",
    }
    root = write_landed_files(
        tmp_path / "landing zone", [make_landed_file(*file) for file in files.items()]
    )
    assert_rows(
        read_landing_folder(spark, root).select("file_path", "payload"), files.items()
    )
    with pytest.raises(MissingDataError):
        read_landing_folder(spark, f"{root}/absent")


def test_date_filter_lists_only_matching_folders(spark, tmp_path, monkeypatch):
    file_specs = [(0, 8, "a.json"), (7, 8, "_b.json"), (0, 1, "c.json")]
    *expected_paths, excluded_path = (
        f"raw/price_date={make_date(price_day)}/ingestion_date={make_date(ingestion_day)}/{name}"
        for price_day, ingestion_day, name in file_specs
    )
    root = write_landed_files(
        tmp_path,
        [make_landed_file(path, "{}") for path in [*expected_paths, excluded_path]],
    )
    listed_folders = []
    original_entries = folders.entries
    monkeypatch.setattr(
        folders,
        "entries",
        lambda session, folder: listed_folders.append(folder)
        or original_entries(session, folder),
    )
    files_df = read_landing_folder(
        spark, root, ["price_date=*", f"ingestion_date={make_date(8)}"]
    )
    assert_rows(files_df.select("file_path"), zip(expected_paths))
    assert not [
        path
        for path in [*listed_folders, *files_df.inputFiles()]
        if str(make_date(1)) in path
    ]
    with pytest.raises(MissingDataError):
        read_landing_folder(spark, root, [str(make_date(8))])


def test_payload_must_be_single_strict_json_value(spark):
    # The malformed payloads are synthetic test data.
    valid_payloads = ["[]", ' {"a": "]\\u00e9"}\n', "null", "1", '""']
    malformed_payloads = [
        "",
        " ",
        "[",
        "[1,]",
        "[NaN]",
        "['a']",
        '["a\tb"]',
        "[] x",
        "[],[]",
        "[]]",
        '[],"1"]',
        "{}{}",
        "[01]",
    ]
    payloads_df = create_df(
        spark, "payload string", zip(valid_payloads + malformed_payloads)
    )
    assert_rows(
        payloads_df.filter(is_single_json_value(col("payload"))), zip(valid_payloads)
    )


@pytest.mark.parametrize("elements", [10, 250_000])
def test_json_validation_is_consistent_across_file_sizes(spark, elements):
    body = repeat(lit(json.dumps({"id": "x" * 100}) + ","), col("elements"))
    expected_by_suffix = {"{}]": True} | dict.fromkeys(
        ["{}", "{}] x", "{},]", "'a']", '"a\tb"]', "NaN]"], False
    )
    files_df = create_df(
        spark,
        "ending string, elements int",
        [(suffix, elements) for suffix in expected_by_suffix],
    )
    assert_rows(
        files_df.select(
            "ending", is_single_json_value(concat(lit("["), body, "ending"))
        ),
        expected_by_suffix.items(),
    )


def test_scratch_space_requires_shared_checkpoint_folder_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch.get_checkpoint_folder(
            make_cluster_session({scratch.CHECKPOINT_SETTING: "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_folder(make_cluster_session({}))


def test_working_folder_is_deleted_on_exit(spark):
    with scratch.working_folder(spark) as folder:
        assert scratch.materialize(spark.range(3), folder).count() == 3
    assert not Path(folder.removeprefix("file:")).exists()


def test_release_scratch_preserves_unrelated_folders(spark):
    (scratch_file,) = scratch.materialize(spark.range(3).coalesce(1)).inputFiles()
    with tempfile.TemporaryDirectory(
        dir=scratch.get_checkpoint_folder(spark).removeprefix("file:")
    ) as unrelated_dir:
        scratch.release_scratch(spark)
        assert (
            Path(unrelated_dir).exists()
            and not Path(scratch_file.removeprefix("file:")).exists()
        )
