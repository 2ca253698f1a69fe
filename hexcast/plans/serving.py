"""Jobs that publish features, serve scoring requests and process request logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    isnull,
    lit,
    nvl2,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from hexcast.domain import CELL_KEY, FEATURES, HOLDOUT, TARGET
from hexcast.functions import payloads
from hexcast.functions.keys import cell_to_string, string_to_cell
from hexcast.functions.numbers import round_half_up
from hexcast.model.deployment import Deployment
from hexcast.model.registry import ModelRegistry, RegisteredModel
from hexcast.model.scoring import predict, score_repeated_keys
from hexcast.operators import changes
from hexcast.operators.joins import join_skewed, lookup_features
from hexcast.operators.requests import (
    ACCEPTED,
    collect_ordered_predictions,
    earliest_reply_per_cell,
    explode_cell_keys,
    parse_calls,
    parse_requests,
)
from hexcast.plans.inputs import select_split
from hexcast.plans.scoring import map_predictions, unscored_cells
from hexcast.session import get_external_key
from hexcast.sources import Namespace, in_few_files, materialize

# Map libraries expect keys of at least this many digits.
_CLIENT_KEY_DIGITS = 15


def deploy_champion(tables: Namespace, out: Namespace) -> Deployment:
    """Publish the stored features to `out` and deploy the Champion against them."""
    deployment = Deployment(out, ModelRegistry(tables))
    deployment.publish_snapshot(tables.read("stored_features"))
    deployment.serve_champion()
    return deployment


def get_or_create_deployment(tables: Namespace, out: Namespace) -> Deployment:
    """Return the deployment in `out`, deploying the Champion if none exists."""
    deployment = Deployment(out, ModelRegistry(tables))
    return (
        deployment
        if deployment.served_version() is not None
        else deploy_champion(tables, out)
    )


def _build_responses(
    keys: DataFrame, id_col: str, model: RegisteredModel, features: DataFrame
) -> DataFrame:
    """Build `predictions`, `unknown_keys` and the JSON `response` per `id_col` from `explode_cell_keys` output."""
    scored = score_repeated_keys(model, keys, features, spread_by=[id_col, "pos"])
    return collect_ordered_predictions(scored, id_col).withColumn(
        "response", payloads.encode_response(col("predictions"))
    )


def _validate_calls(tables: Namespace, out: Namespace) -> DataFrame:
    """Return deduplicated valid calls with their `cells`. Write invalid calls and their payloads to `invalid_calls`."""
    is_invalid = isnull("cells")
    calls = parse_calls(tables.read("endpoint_calls").dropDuplicates(["call_id"]))
    calls = materialize(calls.withColumn("payload", when(is_invalid, col("payload"))))
    out.table("invalid_calls").replace(
        in_few_files(calls.filter(is_invalid).drop("cells"))
    )
    return calls.filter(~is_invalid).drop("payload")


def publish_online_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish a full feature snapshot for key lookups and record the served model version."""
    deployment = deploy_champion(
        Namespace(spark, source), Namespace.for_output(spark, output)
    )
    served_version = lit(deployment.served_version()).cast("int")
    return deployment.features.read().select(
        CELL_KEY, *FEATURES, served_version.alias("served_version")
    )


def probe_served_model(
    spark: SparkSession, source: str, output: str | None = None, keys: int = 5
) -> DataFrame:
    """Smoke-test a deployment: score the lowest holdout keys in one call and return predicted and actual values.

    If nothing is deployed in `output` yet, the Champion is deployed first.
    """
    tables = Namespace(spark, source)
    out = Namespace.for_output(spark, output)
    deployment = get_or_create_deployment(tables, out)
    probes = select_split(tables, HOLDOUT).orderBy(CELL_KEY).limit(keys)
    probe_batch = probes.agg(
        lit(0).alias("call_id"), sort_array(collect_list(struct("*"))).alias("probes")
    )

    call = probe_batch.select(
        "call_id",
        payloads.encode_request(f"probes.{CELL_KEY}", get_external_key(spark)).alias(
            "payload"
        ),
    )
    call_keys = explode_cell_keys(parse_calls(call), "call_id")
    response = _build_responses(
        call_keys,
        "call_id",
        deployment.served_model(),
        deployment.features_for(call_keys),
    )
    predictions = response.select(
        posexplode(payloads.decode_response("response")).alias("pos", "prediction")
    )
    return (
        probe_batch.select(posexplode("probes"))
        .select("pos", "col.*")
        .join(predictions, "pos", "left")
    )


def score_app_requests(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate the string keys in map client requests and score them with the Champion, preserving key order.

    Writes `app_responses` and `refused_requests`. Returns one row per key, plus one with `pos` -1 per rejected request.
    """
    tables = Namespace(spark, source)
    out = Namespace.for_output(spark, output)
    champion = ModelRegistry(tables).champion()
    is_accepted = col("status") == ACCEPTED
    requests = parse_requests(tables.read("app_requests"))
    requests = materialize(
        requests.withColumn("cell_hexes", when(~is_accepted, col("cell_hexes")))
    )
    rejected_requests = (
        out.table("refused_requests")
        .replace(in_few_files(requests.filter(~is_accepted).drop("cells")))
        .read()
    )

    keys = explode_cell_keys(requests.filter(is_accepted), "request_id")
    responses = _build_responses(
        keys, "request_id", champion, tables.read(champion.lookup.table_name)
    )
    stored_responses = (
        out.table("app_responses")
        .replace(responses, model_version=champion.version)
        .read()
    )
    key_predictions = stored_responses.select(
        "request_id", posexplode(arrays_zip("cells", "predictions"))
    ).select(
        "request_id",
        "pos",
        lit(ACCEPTED).alias("status"),
        col("col.cells").alias(CELL_KEY),
        col("col.predictions").alias("prediction"),
    )
    return key_predictions.unionByName(
        rejected_requests.select("request_id", lit(-1).alias("pos"), "status"),
        allowMissingColumns=True,
    )


def answer_endpoint_calls(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Score raw JSON endpoint calls with the Champion. Writes `endpoint_responses` and `invalid_calls`."""
    tables = Namespace(spark, source)
    out = Namespace.for_output(spark, output)
    champion = ModelRegistry(tables).champion()
    keys = explode_cell_keys(_validate_calls(tables, out), "call_id")
    responses = _build_responses(
        keys, "call_id", champion, tables.read(champion.lookup.table_name)
    )
    stored_responses = (
        out.table("endpoint_responses")
        .replace(responses, model_version=champion.version)
        .read()
    )
    valid_calls = stored_responses.select(
        "call_id", lit(True).alias("is_valid"), "predictions", "unknown_keys"
    )
    invalid_calls = (
        out.table("invalid_calls")
        .read()
        .select("call_id", lit(False).alias("is_valid"))
    )
    return valid_calls.unionByName(invalid_calls, allowMissingColumns=True)


def replay_calls_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Score every logged call with both point-in-time features (as of `received_at`) and the stored snapshot.

    `feature_version` is the commit version of the features used, or 0 for the snapshot. Each version of a requested
    cell is scored once, and each key selects its version from the cell's history array, so the join does not fan out.
    """
    tables = Namespace(spark, source)
    model = ModelRegistry(tables).champion().trees
    calls = parse_calls(tables.read("endpoint_calls").dropDuplicates(["call_id"]))
    keys = materialize(explode_cell_keys(calls, "call_id", "received_at"))
    snapshot, change_feed = (
        tables.read(name).join(keys.select(CELL_KEY).distinct(), CELL_KEY, "left_semi")
        for name in ("stored_features", "feature_change_log")
    )
    versions = changes.filter_effective_changes(change_feed).withColumn(
        "prediction", predict(model, where=~col("deleted"))
    )
    cells = snapshot.select(CELL_KEY, predict(model).alias("snapshot_prediction"))
    cells = cells.join(
        changes.collect_histories(versions, CELL_KEY, ["prediction"]), CELL_KEY, "full"
    )

    joined = join_skewed(keys, cells, [CELL_KEY], "left", spread_by=["call_id", "pos"])
    return joined.withColumn(
        "change", changes.entry_as_of("history", col("received_at"))
    ).select(
        "call_id",
        "pos",
        CELL_KEY,
        coalesce("change.last_version", lit(0)).alias("feature_version"),
        nvl2("change", "change.prediction", "snapshot_prediction").alias("prediction"),
        "snapshot_prediction",
    )


def parse_request_keys(spark: SparkSession, source: str) -> DataFrame:
    """Convert the string keys of all requests to exact 64-bit ids and back. Malformed keys yield null."""
    requests = (
        Namespace(spark, source).read("app_requests").dropDuplicates(["request_id"])
    )
    keys = requests.select(
        "request_id", posexplode("cell_hexes").alias("pos", "key_text")
    )
    parsed = keys.withColumn(CELL_KEY, string_to_cell("key_text"))
    return parsed.withColumn("cell_hex", cell_to_string(CELL_KEY, _CLIENT_KEY_DIGITS))


def pack_endpoint_payloads(spark: SparkSession, source: str) -> DataFrame:
    """Serialize each valid map client request as a JSON payload for the model endpoint."""
    requests = parse_requests(Namespace(spark, source).read("app_requests")).filter(
        col("status") == ACCEPTED
    )
    payload = payloads.encode_request("cells", get_external_key(spark)).alias("payload")
    return requests.select("request_id", size("cells").alias("key_count"), payload)


def unpack_endpoint_calls(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Explode logged payloads into one row per key with its position. Quarantine invalid calls in `invalid_calls`."""
    calls = _validate_calls(
        Namespace(spark, source), Namespace.for_output(spark, output)
    )
    return explode_cell_keys(calls, "call_id", "received_at").select(
        "call_id", "pos", CELL_KEY, "received_at"
    )


def lookup_requested_cells(spark: SparkSession, source: str) -> DataFrame:
    """Return request statistics, feature availability, location, and actual and predicted RSRP per requested cell."""
    tables = Namespace(spark, source)
    request_keys = explode_cell_keys(
        parse_requests(tables.read("app_requests")), "request_id", "received_at"
    )
    request_stats = (
        request_keys.dropna(subset=CELL_KEY)
        .groupBy(CELL_KEY)
        .agg(
            count("*").alias("times_asked"),
            count_distinct("request_id").alias("request_count"),
            F.max("received_at").alias("last_asked"),
        )
    )
    actual = tables.read("stored_observations").select(
        CELL_KEY, col(TARGET).alias("actual_rsrp")
    )
    predicted = tables.read("stored_predictions").select(
        CELL_KEY, col("prediction").alias("predicted_rsrp")
    )
    enriched = lookup_features(request_stats, tables.read("stored_features"))
    enriched = enriched.select(
        *request_stats.columns, "has_features", "latitude", "longitude"
    )
    return enriched.join(actual, CELL_KEY, "left").join(predicted, CELL_KEY, "left")


def merge_reply_predictions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert each unscored cell's earliest non-null logged prediction into `map_predictions`, keeping existing values."""
    tables = Namespace(spark, source)
    features = tables.read("stored_features").select(CELL_KEY)
    map_table = map_predictions(tables, Namespace.for_output(spark, output))
    earliest_replies = earliest_reply_per_cell(
        tables.read("app_requests"), tables.read("app_replies"), skip_null=True
    )
    updates = earliest_replies.join(unscored_cells(features, map_table), CELL_KEY)
    map_table.upsert(
        updates.withColumns(
            {"predicted_rsrp": round_half_up(col("answer")), "origin": lit("reply")}
        )
    )
    return features.join(map_table.read(), CELL_KEY, "left").fillna({"origin": "none"})


def append_reply_predictions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Append each observed cell's earliest logged prediction to `prediction_list`, skipping existing keys."""
    tables = Namespace(spark, source)
    prediction_table = Namespace.for_output(spark, output).table("prediction_list")
    if not prediction_table.exists():
        prediction_table.replace(
            tables.read("stored_predictions").withColumn(
                "reply_id", lit(None).cast("long")
            ),
            [CELL_KEY],
        )

    earliest_replies = earliest_reply_per_cell(
        tables.read("app_requests"), tables.read("app_replies"), skip_null=False
    )
    new_rows = earliest_replies.join(
        tables.read("stored_observations").join(
            prediction_table.read(), CELL_KEY, "left_anti"
        ),
        CELL_KEY,
    )
    rounded = new_rows.withColumns(
        {TARGET: round_half_up(col(TARGET)), "prediction": round_half_up(col("answer"))}
    )
    return prediction_table.append(rounded).read()
