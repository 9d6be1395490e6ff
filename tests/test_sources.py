"""Tests for CSV I/O, the curated zone, versioned tables and scratch storage."""

from datetime import date, datetime
from decimal import Decimal
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, count_distinct, spark_partition_id
from pyspark.sql.types import StructType

from starmill.functions.parsing import LocalFormats
from starmill.quality.constraints import ColumnSpec, TableSpec
from starmill.sources import curated
from starmill.sources.catalog import Namespace
from starmill.sources.commits import CommitLog
from starmill.sources.csv_files import MissingColumnsError, read_csv, write_csv
from starmill.sources.curated import CuratedZone
from starmill.sources.files import Location
from starmill.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    scratch_scope,
    get_scratch_root,
)
from starmill.sources.versioned import VersionedTable
from tests.comparison import assert_same_rows, rows

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)


@pytest.fixture
def read_text(spark, tmp_path):
    def read(
        content: str, ddl: str | None = "code string, price decimal(10,2)", **options
    ):
        path = tmp_path / "input.csv"
        path.write_bytes(content.encode())
        return read_csv(spark, str(path), ddl and StructType.fromDDL(ddl), **options)

    return read


def test_csv_round_trip_preserves_edge_case_strings(spark, frame, tmp_path):
    characters = ["a", " ", '"', ",", "\n", "\r", "\\", "#", "\t", "\0", "\ufeff", "é"]
    texts = [
        "NA",
        "null",
        "007",
        *(
            "".join(chars)
            for size in (1, 2, 3)
            for chars in product(characters, repeat=size)
        ),
    ]
    df = frame(
        "first string, last string", [(text, text) for text in texts] + [(None, None)]
    )
    write_csv(df, str(tmp_path / "texts"))
    assert_same_rows(read_csv(spark, str(tmp_path / "texts"), df.schema), df)


def test_csv_round_trip_preserves_typed_values(
    strained_spark, strained_frame, tmp_path
):
    df = strained_frame(
        "at timestamp_ntz, day date, price decimal(10,2), flag boolean, key long",
        [
            (
                datetime(2025, 3, 9, 2, 30, 0, 1),
                date(1, 1, 1),
                Decimal("-0.10"),
                True,
                2**62,
            ),
            (None,) * 5,
        ],
    )
    write_csv(df, str(tmp_path / "values"))
    assert_same_rows(read_csv(strained_spark, str(tmp_path / "values"), df.schema), df)


@pytest.mark.parametrize("multiline", [True, False, None])
def test_columns_are_resolved_by_name(read_text, multiline):
    df = read_text(
        "\ufeffprice,note,code\r\n9.5,x,007\r\n,y,NA\r\n", multiline=multiline
    )
    assert rows(df) == [("007", Decimal("9.50")), ("NA", None)]


def test_locale_formats_are_parsed_only_when_configured(read_text):
    content = 'at,day,price\n31/01/2026 09:05,31.01.2026,"R$9,5"\n2026-02-01 00:00:01,2026-02-01,1.25\n'
    ddl = "at timestamp_ntz, day date, price decimal(10,2)"
    formats = LocalFormats(("dd/MM/yyyy HH:mm", "dd.MM.yyyy"), ",", ("R$",))
    assert rows(read_text(content, ddl, formats=formats)) == [
        (datetime(2026, 1, 31, 9, 5), date(2026, 1, 31), Decimal("9.50")),
        (datetime(2026, 2, 1, 0, 0, 1), date(2026, 2, 1), Decimal("1.25")),
    ]
    for text, options in (
        (content, {}),
        (content.replace("31/01", "31/02"), {"formats": formats}),
    ):
        with pytest.raises(Exception, match="malformed at"):
            read_text(text, ddl, **options).collect()


def test_types_are_inferred_without_a_schema(read_text):
    assert read_text("n,price\n1,9.5\n", None).dtypes == [
        ("n", "int"),
        ("price", "double"),
    ]


def test_missing_file_or_column_raises(spark, read_text, tmp_path):
    with pytest.raises(MissingColumnsError, match="price"):
        read_text("code,Price\nA,1\n")
    with pytest.raises(AnalysisException):
        read_csv(spark, str(tmp_path / "absent.csv"), StructType.fromDDL("a int"))


# These records are intentionally malformed.
@pytest.mark.parametrize("record", ['A,"9,50"', "A,9.505", "A", "A,1,surplus"])
def test_malformed_record_raises(read_text, record):
    with pytest.raises(Exception, match="(?i)malformed"):
        read_text(f"code,price\n{record}\n").collect()


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_publish_replaces_only_target_table(spark, tmp_path, file_format):
    (tmp_path / "notes.txt").write_text("keep me")
    zone = CuratedZone(spark, str(tmp_path))
    zone.publish({"a": spark.range(5), "b": spark.range(1)}, file_format)
    zone.publish({"a": spark.range(7, 9)}, file_format)
    assert (rows(zone.read("a")), rows(zone.read("b"))) == ([(7,), (8,)], [(0,)])
    assert (tmp_path / "notes.txt").read_text() == "keep me"
    assert [path.split("/")[-2] for path in zone.superseded_paths()] == ["a"]


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_new_session_reads_latest_published_rows_from_catalog(
    spark, frame, tmp_path, file_format
):
    zone = CuratedZone(spark, str(tmp_path / "the zone"), f"shelf_{file_format}")
    zone.publish({"a": spark.range(5)}, file_format)
    values = [
        (' "x",\n\\', datetime(2025, 3, 9, 2, 30, 0, 100), JANUARY),
        ("NA", datetime(2025, 1, 1), None),
    ]
    zone.publish(
        {"a": frame("name string, at timestamp_ntz, day date", values)}, file_format
    )
    assert_same_rows(
        spark.newSession().sql(f"SELECT * FROM shelf_{file_format}.a"), values
    )


def test_single_column_table_keeps_null_and_blank_rows(spark, frame, tmp_path):
    zone = CuratedZone(spark, str(tmp_path))
    texts_df = frame("v string", [("a",), (None,), ("",), (" ",)])
    numbers_df = frame("v int", [(1,), (None,)])
    zone.publish({"texts": texts_df, "numbers": numbers_df})
    assert rows(zone.read("texts")) == [(" ",), ("a",), (None,), (None,)]
    assert_same_rows(
        read_csv(spark, zone.paths()["texts"], texts_df.schema), zone.read("texts")
    )
    assert_same_rows(spark.table(f"{zone.schema}.numbers"), numbers_df)


def test_publish_aborts_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        curated, "write_csv", lambda df, path: write_csv(df.filter("id > 0"), path)
    )
    zone = CuratedZone(spark, str(tmp_path))
    with pytest.raises(OSError, match="2 rows, not 3"):
        zone.publish({"a": spark.range(3)})
    assert zone.paths() == {}


def test_failed_publish_commits_no_tables(spark, tmp_path):
    zone = CuratedZone(spark, str(tmp_path))
    with pytest.raises(ValueError, match="table name"):
        zone.publish({"fine": spark.range(1), "../escape": spark.range(1)})
    assert zone.paths() == {}


def test_commit_log_tracks_latest_version_and_rejects_overwrite(spark, tmp_path):
    log = CommitLog(Location(spark, str(tmp_path)))
    for version in range(1, 11):
        assert log.latest_version() == version - 1
        log.commit(version, {"n": version})
    with pytest.raises(OSError):
        log.commit(10, {"n": "rival"})
    assert log.read() == {"n": 10}


def test_replace_overwrites_or_clears_only_specified_partitions(spark, frame, tmp_path):
    table = VersionedTable(spark, str(tmp_path), {"month": col("month")})
    initial_rows = [(JANUARY, 1), (FEBRUARY, 2), (None, 3)]
    table.replace(frame("month date, n int", initial_rows))
    january_files = table.read([(JANUARY,)]).inputFiles()
    table.replace(frame("n int, month date", [(4, FEBRUARY)]), [(FEBRUARY,), (None,)])
    assert rows(table.read()) == [(JANUARY, 1), (FEBRUARY, 4)]
    assert table.read([(JANUARY,)]).inputFiles() == january_files
    assert rows(table.read(version=1)) == initial_rows
    assert len(table.superseded_folders()) == 2
    with pytest.raises(ValueError, match="laid out"):
        VersionedTable(spark, str(tmp_path)).append(table.read())


def test_append_is_idempotent_for_retried_batch(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    for batch_id in (0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id=batch_id)
    table.compact()
    table.append(spark.range(1, 2), batch_id=1)
    assert rows(table.read()) == [(0,), (1,)] and len(table.folders()) == 1
    with pytest.raises(ValueError, match="not from its stream"):
        table.append(spark.range(1), batch_id=0)


def test_skewed_partition_or_bucket_is_written_and_read_by_multiple_tasks(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    skewed_df = session.range(200_000, numPartitions=8).withColumn(
        "key", (col("id") < 0).cast("int")
    )
    table = VersionedTable(session, str(tmp_path / "table"), {"key": col("key")})
    table.replace(skewed_df)
    namespace = Namespace(session, "hot_bucket", str(tmp_path / "ware house"))
    namespace.load(
        TableSpec(
            "t", "id", (ColumnSpec("id", "bigint"), ColumnSpec("key", "int")), "key", 4
        ),
        skewed_df,
    )
    assert (
        len(table.read().inputFiles()) >= 4
        and len(namespace.read("t").inputFiles()) >= 4
    )

    tasks_by_key = (
        namespace.read_by_split("t")
        .withColumn("task", spark_partition_id())
        .groupBy("key")
    )
    assert tasks_by_key.agg(count_distinct("task")).first()[1] >= 4
    assert [
        column.name
        for column in session.catalog.listColumns("hot_bucket.t")
        if column.isBucket
    ] == ["key"]


def test_failed_audit_or_schema_mismatch_leaves_table_unchanged(spark, tmp_path):
    def fail_audit(written_df):
        raise ValueError(f"{written_df.count()} rows")

    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    with pytest.raises(ValueError, match="9 rows"):
        table.replace(spark.range(9), audit=fail_audit)
    with pytest.raises(ValueError, match="holds"):
        table.append(spark.range(9).select(col("id").cast("string")))
    assert rows(table.read()) == [(0,)]


def test_scratch_tables_use_shared_directory_and_are_deleted_on_scope_exit(spark):
    (unscoped_file,) = materialize(spark.range(1).coalesce(1)).inputFiles()
    with scratch_scope(spark):
        (scoped_file,) = materialize(spark.range(1).coalesce(1)).inputFiles()
        assert Location(spark, scoped_file).exists()
    assert get_scratch_root(spark).removeprefix("file:") in unscoped_file
    assert (
        Location(spark, unscoped_file).exists()
        and not Location(spark, scoped_file).exists()
    )


def test_materialize_with_cleanup_deletes_intermediates_and_keeps_result(spark):
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(materialize(spark.range(3).coalesce(1)))
        return intermediate_dfs[0].filter("id > 0")

    result = materialize_with_cleanup(spark, compute)
    assert not Location(spark, intermediate_dfs[0].inputFiles()[0]).exists() and rows(
        result
    ) == [(1,), (2,)]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)
