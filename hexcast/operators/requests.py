"""Process scoring requests from the map client, model endpoint calls, and their replies.

Duplicate deliveries are common, and traffic can be heavily skewed towards a single cell or request.
"""

from http import HTTPStatus

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    collect_list,
    count_if,
    exists,
    floor,
    isnull,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    unix_micros,
    when,
)

from hexcast.domain import CELL_KEY
from hexcast.functions.keys import string_to_cell
from hexcast.functions.payloads import decode_request
from hexcast.operators.joins import join_skewed
from hexcast.operators.projection import with_columns_no_pushdown
from hexcast.session import get_external_key

ACCEPTED = HTTPStatus.OK.value
REPLY_TIMEOUT_S = 60


def parse_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests, parse each key into an id in `cells` (null if malformed) and add the HTTP `status`."""
    deduped_df = requests.dropDuplicates(["request_id"])
    parsed_df = with_columns_no_pushdown(
        deduped_df, {"cells": transform("cell_hexes", string_to_cell)}
    )
    status = (
        when(
            isnull("cell_hexes") | exists("cell_hexes", isnull),
            HTTPStatus.UNPROCESSABLE_ENTITY.value,
        )
        .when(size("cell_hexes") == 0, HTTPStatus.BAD_REQUEST.value)
        .when(exists("cells", isnull), HTTPStatus.INTERNAL_SERVER_ERROR.value)
        .otherwise(ACCEPTED)
    )
    return parsed_df.withColumn("status", status)


def parse_calls(calls: DataFrame) -> DataFrame:
    """Decode each call's payload into the requested `cells`, or null if the payload is invalid."""
    return with_columns_no_pushdown(
        calls,
        {"cells": decode_request("payload", get_external_key(calls.sparkSession))},
    )


def explode_cell_keys(messages: DataFrame, *columns: str) -> DataFrame:
    """Explode `cells` into one row per element, with `columns`, the 0-based index `pos` and `cell_id`."""
    return messages.select(*columns, posexplode("cells").alias("pos", CELL_KEY))


def collect_ordered_predictions(
    scored_keys: DataFrame, message_id_col: str
) -> DataFrame:
    """Collect each message's `cells` and `predictions` in request order, and count its `unknown_keys`.

    The collected arrays fit in one row because they are the same length as the key array that arrived in one row.
    """
    sorted_entries = sort_array(collect_list(struct("pos", CELL_KEY, "prediction")))
    return scored_keys.groupBy(message_id_col).agg(
        sorted_entries[CELL_KEY].alias("cells"),
        sorted_entries["prediction"].alias("predictions"),
        count_if(~col("has_features")).cast("int").alias("unknown_keys"),
    )


def earliest_reply_per_cell(
    requests: DataFrame, replies: DataFrame, skip_null: bool
) -> DataFrame:
    """Return the earliest `answer` and its `reply_id` for each requested cell that received one.

    Replies contain no cell ids, so their values are matched to the request's keys by array position.
    """
    parsed_df = parse_requests(requests).select("request_id", "cells")
    df = join_skewed(
        replies.dropDuplicates(["reply_id"]),
        parsed_df,
        ["request_id"],
        "inner",
        spread_by=["reply_id"],
    )
    answered_keys = F.slice("cells", 1, array_size("predictions"))
    cell_answers = arrays_zip(
        answered_keys.alias(CELL_KEY), col("predictions").alias("answer")
    )
    values_df = df.select("replied_at", "reply_id", posexplode(cell_answers)).select(
        "*", "col.*"
    )
    values_df = values_df.dropna(subset=[CELL_KEY, "answer"] if skip_null else CELL_KEY)
    first_df = values_df.groupBy(CELL_KEY).agg(
        F.min(struct("replied_at", "reply_id", "pos", "answer")).alias("first")
    )
    return first_df.select(CELL_KEY, "first.answer", "first.reply_id")


def reply_outcomes(
    requests: DataFrame, replies: DataFrame, timeout_s: int = REPLY_TIMEOUT_S
) -> DataFrame:
    """Return each request's `outcome`, with the `reply_id` and `latency_ms` of its earliest reply within the timeout.

    Both inputs need `request_id`, a timestamp `at` and an array size `length`. Requests must already be deduplicated.
    """
    sent_df = requests.select(
        "request_id", col("at").alias("asked_at"), col("length").alias("key_count")
    )
    latency_us = unix_micros("at") - unix_micros("asked_at")
    matched_df = join_skewed(
        replies, sent_df, ["request_id"], "inner", spread_by=["reply_id"]
    )
    within_timeout_df = matched_df.filter(latency_us.between(0, timeout_s * 1_000_000))
    earliest_reply = F.min(struct(latency_us.alias("delay"), "reply_id", "length"))
    first_reply_df = within_timeout_df.groupBy("request_id").agg(
        earliest_reply.alias("reply")
    )
    outcome = when(isnull("reply"), "unanswered").when(
        col("reply.length") == col("key_count"), "answered"
    )
    return sent_df.join(first_reply_df, "request_id", "left").select(
        "request_id",
        outcome.otherwise("mismatched").alias("outcome"),
        "reply.reply_id",
        floor(col("reply.delay") / 1_000).alias("latency_ms"),
    )
