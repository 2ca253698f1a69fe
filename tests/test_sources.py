"""Tests for tables, namespaces and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from hexcast.plans.readings import clean_readings
from hexcast.sources import KeyViolation, Namespace, SchemaError, Table, materialize
from hexcast.sources.files import Journal
from hexcast.sources.schemas import create_local_df
from hexcast.sources.scratch import scratch_path, temporary_steps
from tests.support import (
    DEFAULT_RECEIVED_AT,
    to_sorted_tuples,
    assert_same_rows,
    raw_reading,
    read_table,
    stopped_before_commit,
    write_table,
)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_local_df(spark, rows, "key long, value string")


@pytest.fixture
def table(spark, tmp_path, pairs):
    return Table(spark, str(tmp_path / "table"), max_upserts=2).replace(
        pairs((1, "a"), (2, "b")), ["key"], "Pairs."
    )


def test_table_persists_primary_key_and_description(spark, table):
    version = Table(spark, table.path).version()
    assert (version.key, version.description) == (["key"], "Pairs.")


def test_replace_overwrites_data_and_schema_and_retains_previous_version(table):
    table.replace(table.read().select((col("key") * 10).alias("other")))
    assert to_sorted_tuples(table.read()) == [(10,), (20,)]
    assert (
        to_sorted_tuples(table.read(1))
        == to_sorted_tuples(table.restore(1).read())
        == [(1, "a"), (2, "b")]
    )


@pytest.mark.parametrize(
    "rows", [[(3, "c"), (3, "d")], [(None, "c")]], ids=["repeated", "null"]
)
def test_invalid_keys_raise_and_leave_table_unchanged(table, pairs, rows):
    for write in (lambda df: table.replace(df, ["key"]), table.append, table.upsert):
        with pytest.raises(KeyViolation):
            write(pairs(*rows))
    assert to_sorted_tuples(table.read()) == [(1, "a"), (2, "b")]


def test_append_rejects_existing_keys(table, pairs):
    with pytest.raises(KeyViolation):
        table.append(pairs((2, "again")))
    assert to_sorted_tuples(table.append(pairs((3, "c"))).read()) == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]


def test_upserts_and_deletes_are_visible_before_and_after_compaction(table, pairs):
    expected = {1: "a", 2: "b"}
    for change in [
        {2: None, 3: "c"},
        {1: "drop", 9: "drop"},
        {3: "drop"},
        {1: "back"},
        {1: "last"},
    ]:
        table.upsert(pairs(*change.items()), delete_where=col("value") == "drop")
        expected = {
            key: value for key, value in (expected | change).items() if value != "drop"
        }
        assert_same_rows(table.read(), list(expected.items()))
        assert table.version().upserts <= 2


def test_interrupted_write_leaves_table_unchanged(table, pairs):
    for write in (table.replace, table.append, table.upsert):
        with stopped_before_commit(table.path):
            write(pairs((5, "lost")))
    assert to_sorted_tuples(table.read()) == [(1, "a"), (2, "b")]
    table.append(pairs((3, "c"))).upsert(pairs((4, "d")))
    assert to_sorted_tuples(table.read()) == [(1, "a"), (2, "b"), (3, "c"), (4, "d")]


def test_lower_ranked_upsert_does_not_override_higher_rank_after_compaction(
    table, pairs
):
    def upsert_with_rank(rank: int, *rows: tuple) -> None:
        table.upsert(
            pairs(*rows).withColumn("rank", lit(rank)),
            col("value") == "drop",
            rank_by=["rank"],
        )

    upsert_with_rank(5, (1, "drop"), (2, "new"))
    table.compact()
    upsert_with_rank(4, (1, "old"), (2, "old"), (3, "old"))
    assert to_sorted_tuples(table.read()) == [(2, "new"), (3, "old")]


def test_small_upserts_do_not_rewrite_a_large_table(table, pairs):
    folder = (
        table.replace(pairs(*((key, "old") for key in range(100))), ["key"])
        .version()
        .folder
    )
    for key in range(5):
        table.upsert(pairs((key, "new")))
    assert table.version().folder == folder
    assert (
        table.upsert(pairs(*((key, "last") for key in range(95)))).version().folder
        != folder
    )


def test_metadata_size_and_files_read_per_partition_do_not_grow_with_appends(
    spark, tmp_path, pairs
):
    table = Table(spark, str(tmp_path)).create_if_absent(
        pairs().schema, partition_by="key"
    )
    for day in range(12):
        table.append(pairs((day, "first"), (day - 1, "late")))
        assert (
            len(table.read_partitions(pairs((day, None), (99, None))).inputFiles()) == 1
        )
    assert to_sorted_tuples(table.read_partitions(pairs((3, None)))) == [
        (3, "first"),
        (3, "late"),
    ]
    metadata_sizes = [path.stat().st_size for path in tmp_path.glob("_versions/*.json")]
    assert max(metadata_sizes) - min(metadata_sizes) < 5


def test_journal_rejects_duplicate_entry_number(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    journal.add({"writer": 1}, number=1)
    with pytest.raises(FileExistsError):
        journal.add({"writer": 2}, number=1)
    assert journal.read() == {"writer": 1}


def test_journal_reads_latest_entry(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    assert journal.read() is None
    for number in range(1, 20):
        journal.add({"number": number})
        assert journal.read() == {"number": journal.last_number()} == {"number": number}


def test_missing_column_raises_schema_error_in_batch_and_stream(spark, odd, tmp_path):
    write_table(
        tmp_path,
        "signal_points",
        read_table(odd, "signal_points").drop_columns("ed_timestamp"),
    )
    namespace = Namespace(spark, str(tmp_path))
    for read in (namespace.read, namespace.read_stream):
        with pytest.raises(
            SchemaError, match="signal_points lacks the columns ed_timestamp"
        ):
            read("signal_points")


def test_column_matching_ignores_case_and_order(spark, odd, tmp_path):
    towers = read_table(odd, "cell_towers")
    uppercased = towers.rename_columns(
        [name.upper() for name in towers.column_names]
    ).select([4, 3, 2, 1, 0])
    write_table(tmp_path, "cell_towers", uppercased.append_column("extra", towers[0]))
    assert_same_rows(Namespace(spark, str(tmp_path)).read("cell_towers"), towers)


def test_raw_input_accepts_already_typed_columns(spark, tmp_path):
    write_table(tmp_path, "signal_points", [raw_reading(1, 1e-7, -111.87)])
    expected = clean_readings(spark, str(tmp_path)).toArrow()
    typed_columns = {
        "received_at": [DEFAULT_RECEIVED_AT.replace(tzinfo=None)],
        "latitude": [1e-7],
        "ed_timestamp": [DEFAULT_RECEIVED_AT],
    }
    write_table(
        tmp_path,
        "signal_points",
        pa.table(read_table(tmp_path, "signal_points").to_pydict() | typed_columns),
    )
    assert_same_rows(clean_readings(spark, str(tmp_path)), expected)
    received_at_df = (
        Namespace(spark, str(tmp_path)).read("signal_points").select("received_at")
    )
    assert to_sorted_tuples(received_at_df) == [
        (DEFAULT_RECEIVED_AT.replace(tzinfo=None),)
    ]


def test_catalog_table_is_readable_and_replace_retains_old_files(spark, odd):
    towers_df = Namespace(spark, str(odd)).read("cell_towers")
    spark.sql("CREATE SCHEMA radio")
    towers_df.write.saveAsTable("radio.cell_towers")
    catalog = Namespace(spark, "catalog:spark_catalog.radio")
    assert catalog.has("cell_towers") and not catalog.has("signal_points")
    original_df = catalog.read("cell_towers")
    catalog.table("cell_towers").replace(towers_df.limit(1))
    assert catalog.read("cell_towers").count() == 1
    assert_same_rows(original_df, towers_df)


def test_spark_sql_reads_current_rows_of_catalog_output(spark, pairs):
    table = Namespace.for_output(spark, "catalog:written").table("pairs")
    table.replace(pairs((1, "a"), (2, "b")), ["key"], "It's pairs.").append(
        pairs((3, "c"))
    )
    table.upsert(pairs((1, "drop"), (2, "new")), col("value") == "drop")
    with pytest.raises(KeyViolation):
        table.replace(pairs((9, "x"), (9, "y")), ["key"])
    assert to_sorted_tuples(spark.sql("SELECT * FROM written.pairs")) == [
        (2, "new"),
        (3, "c"),
    ]
    assert spark.catalog.getTable("written.pairs").description == "It's pairs."
    assert (
        spark.sql("SHOW TBLPROPERTIES written.pairs ('primary_key')").first().value
        == "key"
    )
    table.replace(pairs((4, "d")).select("value"))
    assert to_sorted_tuples(spark.table("written.pairs")) == [("d",)]


def test_scratch_tables_use_checkpoint_dir_and_only_temporary_ones_are_removed(spark):
    def get_data_dir(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    retained_dir = get_data_dir(materialize(spark.range(3)))
    with temporary_steps(spark):
        temp_dir = get_data_dir(materialize(spark.range(3)))
    assert (
        retained_dir.parent
        == temp_dir.parent
        == Path(spark.conf.get("spark.checkpoint.dir"))
    )
    assert retained_dir.exists() and not temp_dir.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(session, "step")
