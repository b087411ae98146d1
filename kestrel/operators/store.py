"""The feature log read back: decoding, validation, latest values and lookups.

The log is keyless and append-only. "Current value" always means the record
last in log order (arrival time, then offset) per entity and feature, found
with a ``max_by`` aggregate rather than a sort, so a hot entity is reduced
map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.labels import (
    WINDOW_FEATURES,
    feature_entity_type,
    feature_family,
    is_affinity_name,
)
from kestrel.functions.time import millis_between, parse_emission_time
from kestrel.operators.enrich import last_in_log_order
from kestrel.operators.ordered import carry_forward, number_in_order

LOG_ORDER = ("arrival_ts", "record_offset")
KEY = ["entity_id", "feature_name"]
LATEST_COLUMNS = ["entity_id", "feature_name", "record_offset", "feature_value", "computed_at"]

# A feature value is a plain decimal number: '0.25', '7', '-3.5'.
VALUE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

#: The JSON object that a feature record is on the wire.
WIRE_FIELDS = "entity_id string, feature_name string, feature_value string, computed_at string"

_WS = r"^\s+|\s+$"


def trimmed(text: Column) -> Column:
    """Text without leading and trailing white space (blanks, tabs, newlines)."""
    return F.regexp_replace(text, _WS, "")


def feature_number(value: Column) -> Column:
    return F.when(value.rlike(VALUE_PATTERN), value.try_cast(T.DoubleType()))


def decode_wire_records(records: DataFrame) -> DataFrame:
    """Feature records from their ``key``/``value`` form, as a topic consumer gets them.

    Other columns, such as the topic's offset, stay. A value that is no JSON object
    gives nulls.
    """
    others = [c for c in records.columns if c not in ("key", "value")]
    return records.select(*others, F.from_json("value", WIRE_FIELDS).alias("_r")).select(*others, "_r.*")


def received_features(messages: DataFrame) -> DataFrame:
    """Typed rows of topic messages (record_offset, arrival_ts, value), with their age on receipt."""
    return decode_feature_log(decode_wire_records(messages)).withColumn(
        "freshness_ms", age_ms(F.col("computed_at_ts"), F.col("arrival_ts")))


def compacted_topic(log: DataFrame) -> DataFrame:
    """The last ``value`` of each ``key``, as a compacted topic keeps it, decoded for serving.

    Records of one key follow each other by window, those without a window by the batch
    that published them. The key tells users from contents with the same id.
    """
    last = log.groupBy("key").agg(F.max_by("value", F.struct("window_start", "batch_id")).alias("value"))
    entity_type = F.from_json("key", "array<string>")[0]
    return decode_wire_records(last.withColumn("entity_type", entity_type))


def decode_feature_log(records: DataFrame) -> DataFrame:
    """Typed view of every record: numeric value, emission time, entity type."""
    return records.select(
        "record_offset", "arrival_ts",
        feature_entity_type(F.col("feature_name")).alias("entity_type"),
        "entity_id", "feature_name", "feature_value",
        feature_number(F.col("feature_value")).alias("value"),
        parse_emission_time(F.col("computed_at")).alias("computed_at_ts"),
    )


def invalid_feature_records(records: DataFrame) -> DataFrame:
    """Records a consumer cannot use, with the first check they fail."""
    name = F.col("feature_name")
    known = name.isin(*WINDOW_FEATURES) | is_affinity_name(name)
    reason = (
        F.when(name.isNull(), F.lit("null_name"))
        .when(~known, F.lit("unknown_name"))
        .when(feature_number(F.col("feature_value")).isNull(), F.lit("bad_value"))
        .when(parse_emission_time(F.col("computed_at")).isNull(), F.lit("bad_time"))
    )
    return records.select("record_offset", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def latest_features(records: DataFrame) -> DataFrame:
    """The last record per (entity_id, feature_name); a null name is its own key."""
    return last_in_log_order(records.select(*LATEST_COLUMNS, "arrival_ts"), KEY, LOG_ORDER).select(
        *LATEST_COLUMNS
    )


def merge_latest(snapshot: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of log records into a snapshot of current values.

    Both sides carry ``arrival_ts`` so the newest in log order wins; merging
    the same batch twice gives the same snapshot.
    """
    cols = [*LATEST_COLUMNS, "arrival_ts"]
    return last_in_log_order(
        snapshot.select(*cols).unionByName(batch.select(*cols)), KEY, LOG_ORDER
    )


def lookup_entity(latest: DataFrame, entity_id: str | None) -> DataFrame:
    """Latest features of one id (trimmed, exact match); all rows when blank."""
    wanted = (entity_id or "").strip()
    if not wanted:
        return latest
    return latest.filter(F.col("entity_id") == F.lit(wanted))


def feature_vectors(latest: DataFrame) -> DataFrame:
    """One row per entity: a map of its current feature values.

    The map of an entity holds one entry per feature name, so the collected
    group is bounded by the number of features, not by the log.
    """
    named = latest.filter(F.col("feature_name").isNotNull())
    return (
        named.groupBy("entity_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("feature_name", "feature_value")))
             .alias("features"))
        .withColumn("n_features", F.size("features"))
    )


def entity_history(records: DataFrame, entity_id: str) -> DataFrame:
    """Every record of one entity, decoded, numbered per feature in log order."""
    wanted = (entity_id or "").strip()
    mine = records.filter(F.col("entity_id") == F.lit(wanted)) if wanted else records.limit(0)
    decoded = decode_feature_log(mine).select(
        "record_offset", "arrival_ts", "feature_name", "feature_value", "value", "computed_at_ts",
    )
    return number_in_order(decoded, ["feature_name"], list(LOG_ORDER))


def shared_entity_ids(records: DataFrame) -> DataFrame:
    """Ids used both by user features and by content features."""
    kind = feature_entity_type(F.col("feature_name"))
    return (
        records.groupBy("entity_id")
        .agg(
            F.count_if(kind == "user").alias("user_records"),
            F.count_if(kind == "content").alias("content_records"),
        )
        .filter((F.col("user_records") > 0) & (F.col("content_records") > 0))
    )


def serve_lookups(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Feature values known at each request time, per request and feature.

    Repeated request rows are answered once; ids are trimmed, case kept. Only
    records of requested ids are read on. Each request asks once for every feature
    its entity has; questions and records then go into one order by time, and each
    question takes the last record before it.
    """
    asks = (
        requests.dropDuplicates(["request_id"])
        .select("request_id", "request_ts", trimmed(F.col("entity_id")).alias("entity_id"))
        .filter((F.col("entity_id") != "") & F.col("request_ts").isNotNull())
    )
    known = records.filter(F.col("arrival_ts").isNotNull()).join(
        asks.select("entity_id").distinct(), "entity_id", "left_semi"
    )
    questions = asks.join(known.select(*KEY).distinct(), "entity_id").select(
        *KEY, F.col("request_ts").alias("at"), F.lit(1).alias("side"), F.col("request_id").alias("place"),
    )
    answers = known.select(
        *KEY, F.col("arrival_ts").alias("at"), F.lit(0).alias("side"), F.col("record_offset").alias("place"),
        F.struct("record_offset", "feature_value", "computed_at").alias("record"),
    )
    carried = carry_forward(questions.unionByName(answers, allowMissingColumns=True),
                            KEY, ["at", "side", "place"], "record")
    return carried.filter((F.col("side") == 1) & F.col("record").isNotNull()).select(
        F.col("place").alias("request_id"), *KEY, "record.*"
    )


def age_ms(computed: Column, now: Column) -> Column:
    """``now`` minus the instant ``computed`` in ms, two decimals, not clamped."""
    micros = F.unix_micros(now.cast("timestamp")) - F.unix_micros(computed)
    return F.round(micros.cast(T.DecimalType(38, 0)) / F.lit(1000), 2).cast(T.DoubleType())


def freshness_ms(computed_at: Column, now: Column) -> Column:
    """Age at ``now`` of a record with the emission time ``computed_at``, given as text."""
    return age_ms(parse_emission_time(computed_at), now)


def freshness(records: DataFrame, now: Column) -> DataFrame:
    """Age of each record's value at ``now``, in ms with two decimals."""
    return records.select(
        "record_offset", "entity_id", "feature_name",
        freshness_ms(F.col("computed_at"), now).alias("freshness_ms"),
    )


def delivery_delays(records: DataFrame) -> DataFrame:
    """Arrival minus emission time per record, with the feature family."""
    computed = parse_emission_time(F.col("computed_at"))
    return records.select(
        feature_family(F.col("feature_name")).alias("family"),
        millis_between(F.col("arrival_ts"), computed).alias("delay_ms"),
    ).filter(F.col("family").isNotNull() & F.col("delay_ms").isNotNull())
