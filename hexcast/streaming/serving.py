"""Streaming jobs that process model endpoint traffic and the feature change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_size, col, explode, isnotnull, isnull

from hexcast.functions import utc
from hexcast.model.deployment import Deployment
from hexcast.model.registry import ModelRegistry
from hexcast.model.scoring import score_repeated_keys
from hexcast.operators.grids import Grid
from hexcast.operators.requests import explode_cell_keys, parse_calls, reply_outcomes
from hexcast.plans.feature_store import FeatureFeed, merge_changes
from hexcast.plans.features import build_features_by_range
from hexcast.plans.serving import get_or_create_deployment
from hexcast.sources import Namespace, materialize
from hexcast.streaming.runner import (
    Batch,
    TriggerOptions,
    dedupe_messages,
    run_foreach_batch,
)


def stream_score_calls(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Score endpoint calls as they arrive, using the deployed features and model.

    Writes predictions to `call_answers`, one row per key, and malformed calls to `unreadable_calls`.
    """
    source_ns = Namespace(spark, source)
    output_ns = Namespace.for_output(spark, output)
    deployment = get_or_create_deployment(source_ns, output_ns)
    answers_table = output_ns.table("call_answers")
    model = deployment.served_model()

    def score_batch(batch: Batch) -> None:
        with batch.cached() as parsed:
            keys = explode_cell_keys(parsed, "call_id")
            scored = score_repeated_keys(
                model, keys, deployment.features_for(keys), spread_by=["call_id", "pos"]
            )
            batch.append(answers_table, scored.select(*keys.columns, "prediction"))
            batch.append(
                output_ns.table("unreadable_calls"),
                parsed.filter(isnull("cells")).drop("cells"),
            )

    calls = dedupe_messages(
        source_ns.read_stream("endpoint_calls", pace.files_per_batch), "call_id"
    )
    return run_foreach_batch(answers_table, parse_calls(calls), score_batch, pace)


def stream_sync_online_features(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Sync `online_features` from the change feed. Late-arriving changes never overwrite newer ones."""
    source_ns = Namespace(spark, source)
    deployment = Deployment(
        Namespace.for_output(spark, output), ModelRegistry(source_ns)
    )
    if not deployment.features.exists():
        deployment.publish_snapshot(source_ns.read("stored_features"))

    def merge_batch(batch: Batch) -> None:
        merge_changes(deployment.features, batch.rows, batch_id=batch.id)

    return run_foreach_batch(
        deployment.features,
        source_ns.read_stream("feature_change_log", pace.files_per_batch),
        merge_batch,
        pace,
    )


def stream_rebuilds_to_online(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    spans: str = "/2025-03-22,2025-03-04/2025-03-25,2025-03-07/",
    grid: Grid = Grid.EQUAL_AREA,
) -> DataFrame:
    """Rebuild features for successive arrival time ranges and stream the changes to `online_features`.

    `spans` lists a `<from>/<before>` range per build. The first build is published as a snapshot. Each later one
    appends its changes to the feed, which the stream then applies. A restart resumes after the last completed build.
    """
    output_ns = Namespace.for_output(spark, output)
    pending_spans = spans.split(",")
    feed = FeatureFeed(output_ns)
    deployment = Deployment(output_ns, ModelRegistry(output_ns))

    def sync_online_features() -> None:
        if not deployment.features.exists():
            deployment.publish_snapshot(output_ns.read("stored_features"))
        if output_ns.has("feature_change_log"):
            stream_sync_online_features(spark, output_ns.path, output_ns.path)

    if feed.last_build() in pending_spans:
        pending_spans = pending_spans[pending_spans.index(feed.last_build()) + 1 :]
        sync_online_features()
    for span, features in (
        build_features_by_range(Namespace(spark, source), pending_spans, grid).items()
        if pending_spans
        else ()
    ):
        feed.add_build(features, span, grid)
        sync_online_features()
    return deployment.features.read()


def stream_match_replies(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Match replies to requests in `request_outcomes` to identify requests that timed out.

    A request is unanswered until a reply timestamped within the timeout arrives, however late it is delivered.
    A stream-stream outer join would require a watermark and hold all replies to a request in one task. Instead,
    both streams append to a narrow log partitioned by day, and each batch reads only the partitions it needs.
    """
    source_ns = Namespace(spark, source)
    output_ns = Namespace.for_output(spark, output)
    traffic_log = output_ns.working_table("traffic_log")
    outcomes_table = output_ns.table("request_outcomes")
    is_reply = isnotnull("reply_id")

    def read_messages(table_name: str, time_col: str, array_col: str) -> DataFrame:
        stream = source_ns.read_stream(
            table_name, pace.files_per_batch
        ).withColumnRenamed(time_col, "at")
        return stream.withColumns(
            {"length": array_size(array_col), "day": utc.epoch_day("at")}
        ).drop(array_col)

    def get_partition_days(df: DataFrame, day_offset: int) -> DataFrame:
        return df.select(explode(array("day", col("day") + day_offset)).alias("day"))

    def match_batch(batch: Batch) -> None:
        with batch.cached() as new_messages:
            batch.append(traffic_log, new_messages.distinct(), partition_by="day")
            # A reply just after midnight may match a request from the previous day.
            candidate_requests = traffic_log.read_partitions(
                get_partition_days(new_messages, -1)
            ).filter(~is_reply)
            affected_requests = materialize(
                candidate_requests.join(
                    new_messages.select("request_id").distinct(), "request_id"
                ).distinct()
            )
            candidate_replies = traffic_log.read_partitions(
                get_partition_days(affected_requests, 1)
            ).filter(is_reply)
            batch.upsert(
                outcomes_table,
                reply_outcomes(affected_requests, candidate_replies),
                ["request_id"],
            )

    requests = read_messages("app_requests", "received_at", "cell_hexes")
    replies = read_messages("app_replies", "replied_at", "predictions")
    return run_foreach_batch(
        outcomes_table,
        replies.unionByName(requests, allowMissingColumns=True),
        match_batch,
        pace,
    )
