"""Tests for the streaming jobs with out-of-order input, multiple micro-batches and interruptions."""

import os
import time
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from hexcast.jobs import JOBS
from hexcast.sources import Namespace, Table
from hexcast.streaming.runner import Batch, TriggerOptions, dedupe_messages
from tests.statements import STREAMING_STATEMENTS
from tests.support import (
    DEFAULT_RECEIVED_AT,
    assert_same_rows,
    copy_tables,
    raw_reading,
    read_table,
    run_sql,
    settings,
    split_randomly,
    stopped_before_commit,
    write_table,
)

# Maps each job to its streaming input tables and the table it commits last in a micro-batch.
STREAMING_JOBS = {
    "stream_enrich_readings": (["signal_points"], "enriched_readings"),
    "stream_cell_features": (["signal_points"], "cell_totals"),
    "stream_hourly_cell_signal": (["signal_points"], "hourly_cell_signal"),
    "stream_prediction_error": (["signal_points"], "prediction_error"),
    "stream_score_calls": (["endpoint_calls"], "unreadable_calls"),
    "stream_sync_online_features": (["feature_change_log"], "online_features"),
    "stream_match_replies": (["app_requests", "app_replies"], "request_outcomes"),
}


def remove_last_checkpoint_commit(output) -> None:
    """Delete the latest checkpoint commit to simulate a failure between the job's last write and Spark's commit."""
    last_commit = max(output.glob("*/_checkpoint/commits/[0-9]"))
    for path in [
        *last_commit.parent.glob(f"{last_commit.name}*"),
        *last_commit.parent.glob(f".{last_commit.name}*"),
    ]:
        path.unlink()


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_stream_matches_batch_result_after_failures_and_restarts(
    spark, odd, tmp_path, job
):
    input_tables, last_table = STREAMING_JOBS[job]
    source = copy_tables(odd, tmp_path / "source", leave_out=input_tables)
    output = tmp_path / "output"
    parts = {name: split_randomly(read_table(odd, name), 3) for name in input_tables}

    def write_parts_and_run(*part_indices: int):
        for name in input_tables:
            for index in part_indices:
                write_table(source, name, parts[name][index], part=f"part-{index}")
        return JOBS[job](
            spark, str(source), str(output), TriggerOptions(files_per_batch=1)
        )

    write_parts_and_run(0)
    remove_last_checkpoint_commit(output)
    write_parts_and_run()
    with stopped_before_commit(f"output/{last_table}"):
        write_parts_and_run(1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            write_parts_and_run(2), run_sql(STREAMING_STATEMENTS[job], odd)
        )


@pytest.mark.parametrize(
    "job", ["stream_enrich_readings", "stream_cell_features", "stream_match_replies"]
)
def test_stream_can_start_with_empty_source(spark, odd, tmp_path, job):
    input_tables, _ = STREAMING_JOBS[job]
    source = copy_tables(odd, tmp_path / "source", leave_out=input_tables)
    output = str(tmp_path / "output")
    for name in input_tables:
        (source / f"{name}.parquet").mkdir()
    assert JOBS[job](spark, str(source), output).isEmpty()
    for name in input_tables:
        write_table(source, name, read_table(odd, name), part="all")
    assert_same_rows(
        JOBS[job](spark, str(source), output), run_sql(STREAMING_STATEMENTS[job], odd)
    )


def test_running_stream_ingests_files_as_they_arrive(spark, odd, tmp_path):
    job = "stream_sync_online_features"
    input_table = "feature_change_log"
    source = copy_tables(odd, tmp_path / "source", leave_out=[input_table])
    output = str(tmp_path / "output")
    online_table = Namespace(spark, output).table("online_features")
    input_dir = source / f"{input_table}.parquet"
    input_dir.mkdir()

    def wait_until(condition) -> None:
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline and not job_future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(
            JOBS[job],
            spark,
            str(source),
            output,
            TriggerOptions(every="100 milliseconds"),
        )
        try:
            wait_until(lambda: spark.streams.active)
            for index, part in enumerate(
                split_randomly(read_table(odd, input_table), 2)
            ):
                # Spark ignores files with a leading underscore, so it never reads a partially written file.
                write_table(source, input_table, part, part="_upload")
                (input_dir / "_upload.parquet").rename(
                    input_dir / f"part-{index}.parquet"
                )
                wait_until(lambda: online_table.get_property("batch_id") == index)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_same_rows(job_future.result(), run_sql(STREAMING_STATEMENTS[job], odd))


def test_rebuilds_sync_to_online_table_after_interrupted_writes(spark, odd, tmp_path):
    job = "stream_rebuilds_to_online"
    for journal, allowed_commits in (
        ("online_features", 0),
        ("feature_change_log", 1),
        ("online_features", 0),
    ):
        with stopped_before_commit(journal, allowed_commits):
            JOBS[job](spark, str(odd), str(tmp_path))
    for _ in range(2):
        assert_same_rows(
            JOBS[job](spark, str(odd), str(tmp_path)),
            run_sql(STREAMING_STATEMENTS[job], odd),
        )


@pytest.mark.parametrize("job", ["stream_cell_features", "stream_match_replies"])
def test_files_read_and_written_per_batch_do_not_grow_with_history(
    spark, odd, tmp_path, monkeypatch, job
):
    source = copy_tables(odd, tmp_path / "source", leave_out=STREAMING_JOBS[job][0])
    output = tmp_path / "output"
    num_days = 7
    for day in range(num_days):
        now = DEFAULT_RECEIVED_AT + timedelta(days=day)
        # Each day adds a new location and a late-arriving row for the previous day.
        rows_by_table = {
            "signal_points": [
                raw_reading(
                    2 * day + late,
                    10,
                    5 * (day - late),
                    now - timedelta(hours=25 * late),
                )
                for late in (0, 1)
            ],
            "app_requests": [(day, now, ["1"])],
            "app_replies": [(day, day - 1, now - timedelta(days=1), [-90.0])],
        }
        for name in STREAMING_JOBS[job][0]:
            write_table(source, name, rows_by_table[name], part=f"day-{day}")
            os.utime(
                source / f"{name}.parquet" / f"day-{day}.parquet", (day + 1, day + 1)
            )

    files_read = defaultdict(set)
    output_file_counts = {}
    original_scan = Table._scan
    original_init = Batch.__init__

    def spy_batch_init(batch: Batch, rows, batch_id: int) -> None:
        output_file_counts[batch_id] = len(list(output.rglob("*.parquet")))
        original_init(batch, rows, batch_id)

    def spy_scan(table: Table, *args, **kwargs):
        df = original_scan(table, *args, **kwargs)
        files_read[max(output_file_counts)].update(df.inputFiles())
        return df

    monkeypatch.setattr(Batch, "__init__", spy_batch_init)
    monkeypatch.setattr(Table, "_scan", spy_scan)
    JOBS[job](spark, str(source), str(output), TriggerOptions(files_per_batch=1))
    io_counts = {
        (len(files_read[day]), output_file_counts[day + 1] - output_file_counts[day])
        for day in range(3, num_days - 1)
    }
    assert len(io_counts) == 1 and all(io_counts.pop())


def test_messages_are_partially_deduplicated_before_shuffle(spark, tmp_path):
    spark.range(60_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, id, -1) AS id"
    ).write.parquet(str(tmp_path / "in"))
    deduped_df = dedupe_messages(
        spark.readStream.schema("id long").parquet(str(tmp_path / "in")), "id"
    )
    query = (
        deduped_df.writeStream.format("noop")
        .trigger(availableNow=True)
        .start(checkpointLocation=str(tmp_path / "state"))
    )
    query.awaitTermination()
    progress = query.recentProgress[0]
    assert progress.sink.numOutputRows == 20_001
    assert progress.stateOperators[0].customMetrics["numDroppedDuplicateRows"] < 10
