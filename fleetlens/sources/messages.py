"""Broker records: strict JSON decoding, quarantine, encoding and message views.

Records carry ``topic, partition, offset, key, value, broker_ts`` as a broker source
delivers them. Values are parsed once into a VARIANT; each field is then taken only when
its JSON type is right, so a number sent as text nulls that one column and never the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Tick fields of a telemetry message and the JSON kind each must have.
TICK_FIELDS = (
    ("ts", "integer"), ("robot_id", "string"), ("run_id", "string"),
    ("x", "number"), ("y", "number"), ("theta", "number"), ("v_lin", "number"), ("v_ang", "number"),
    ("cmd_v_lin", "number"), ("cmd_v_ang", "number"), ("battery_pct", "number"),
    ("motor_current", "number"), ("motor_temp", "number"), ("min_obstacle_dist", "number"),
    ("task_state", "string"), ("current_edge", "string"), ("goal_node", "string"),
)

# Fields of an alert message; each kind of alert fills its own.
ALERT_FIELDS = (
    ("type", "string"), ("ts", "integer"), ("robot_id", "string"), ("run_id", "string"), ("threshold_reasons", "strings"),
    ("if_anomaly", "small integer"), ("motor_temp", "number"), ("motor_current", "number"), ("battery_pct", "number"),
    ("window_start", "string"), ("window_end", "string"), ("min_dist", "number"), ("max_dist", "number"),
    ("stall_duration_s", "number"), ("n_msgs", "integer"), ("current_edge", "string"), ("robots", "strings"),
    ("channel", "string"), ("current_value", "number"), ("critical_threshold", "number"), ("lead_time_s", "number"),
    ("n_crossings", "small integer"),
)
RECORD_COLUMNS = ("topic", "partition", "offset", "key", "value", "broker_ts")
_COLUMN_TYPES = {"integer": "bigint", "small integer": "int", "number": "double", "string": "string", "strings": "array<string>"}

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def once(value: Column) -> Column:
    """``value`` worked out once a row, however many columns and filters use the result.

    Spark repeats an expression in every filter that it moves below the column's definition, but
    moves none below a generator.
    """
    return F.explode(F.array(value))


def with_parsed(records: DataFrame, *keep: Column | str) -> DataFrame:
    """``keep`` and ``_v``, the record's value as a VARIANT, or null when it is not one JSON value.

    The parser stops at the end of the first value and ignores what follows. So the value is put
    into a list before a zero, which is lost or shows a third item if the text closes the list by
    itself. Only text with a closing bracket can do that and bring a zero of its own; it is parsed
    again behind a zero.
    """
    value = F.col("value")
    before = F.try_parse_json(F.concat(F.lit("["), value, F.lit(",0]")))
    behind = F.try_parse_json(F.concat(F.lit("[0,"), value, F.lit("]")))
    parsed = records.select("*", once(before).alias("_before"))
    ends = F.when(value.contains("]"), behind.isNotNull() & F.try_variant_get(behind, "$[2]", "variant").isNull()).otherwise(True)
    alone = (F.try_variant_get("_before", "$[1]", "int") == 0) & F.try_variant_get("_before", "$[2]", "variant").isNull() & ends
    return parsed.select(*keep, once(F.when(alone, F.try_variant_get("_before", "$[0]", "variant"))).alias("_v"))


def json_kind(v: Column, field: str) -> Column:
    """Schema name of a top-level field ('BIGINT', 'STRING', 'OBJECT<...>', ...), null
    when the field is absent; 'VOID' for JSON null."""
    sub = F.try_variant_get(v, f"$.{field}", "variant")
    return F.when(sub.isNotNull(), F.schema_of_variant(sub))


def has_kind(kind_col: Column, kind: str) -> Column:
    if kind in ("integer", "small integer"):
        return kind_col.isin(*_INTEGER_TYPES)
    if kind == "number":
        return kind_col.isin(*_INTEGER_TYPES) | kind_col.startswith("DECIMAL") | kind_col.isin("DOUBLE", "FLOAT")
    if kind == "string":
        return kind_col == "STRING"
    if kind == "strings":
        return kind_col.isin("ARRAY<STRING>", "ARRAY<VOID>")
    raise ValueError(kind)


def typed_field(v: Column, field: str, kind: str) -> Column:
    """The field cast to its column type when its JSON type is right and it fits, else null."""
    return typed_value(v, f"$.{field}", json_kind(v, field), kind)


def typed_value(v: Column, path: str, found: Column, kind: str) -> Column:
    """What stands at ``path``, whose schema name is ``found``, if that suits ``kind`` and it fits."""
    value = F.when(has_kind(found, kind), F.try_variant_get(v, path, _COLUMN_TYPES[kind]))
    # the type of a list says nothing about nulls in it
    return F.when(~F.exists(value, lambda item: item.isNull()), value) if kind == "strings" else value


def is_object(v: Column) -> Column:
    """True for a JSON object."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def decode_messages(records: DataFrame) -> DataFrame:
    """Classify each record as ok, empty, malformed or missing_id, with its robot id and
    event time (``ts``, or ``start_ts`` for fault labels) when they are integers."""
    d = with_parsed(records, "topic", "partition", "offset", "value")
    empty = F.col("value").isNull() | (F.btrim(F.col("value"), F.lit(" \t\n\r\f\v")) == "")
    obj = is_object(F.col("_v"))
    rid = typed_field(F.col("_v"), "robot_id", "string")
    status = (
        F.when(empty, "empty").when(~obj, "malformed").when(rid.isNull(), "missing_id").otherwise("ok")
    )
    event_ts = F.when(
        F.col("topic") == "injected_faults", typed_field(F.col("_v"), "start_ts", "integer")
    ).otherwise(typed_field(F.col("_v"), "ts", "integer"))
    return d.select(
        "topic", "partition", "offset", status.alias("status"),
        F.when(status == "ok", rid).alias("robot_id"),
        F.when(obj, event_ts).alias("event_ts"),
    )


def with_fields(records: DataFrame, fields: tuple[tuple[str, str], ...], required: tuple[str, ...]) -> DataFrame:
    """``records`` as ``record`` with typed ``fields`` and ``ok``: the value is a JSON object that
    has all ``required`` fields. Every other field takes the JSON value of the same name when its
    type is right (integers are accepted for doubles), else null."""
    d = with_parsed(records, F.struct(*RECORD_COLUMNS).alias("record"))
    d = d.select("record", is_object(F.col("_v")).alias("_object"), *[F.try_variant_get("_v", f"$.{name}", "variant").alias(name) for name, _ in fields])
    kinds = [F.when(F.col(name).isNotNull(), F.schema_of_variant(name)).alias(name) for name, _ in fields]
    d = d.select("*", once(F.struct(*kinds)).alias("_kinds"))
    d = d.select("record", "_object", *[typed_value(F.col(name), "$", F.col(f"_kinds.{name}"), kind).alias(name) for name, kind in fields])
    ok = F.col("_object")
    for name in required:
        ok = ok & F.col(name).isNotNull()
    return d.withColumn("ok", ok).drop("_object")


def split_decoded(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Good rows with their partition and offset, and the records of the others."""
    fields = [c for c in decoded.columns if c not in ("record", "ok")]
    return decoded.where("ok").select("record.partition", "record.offset", *fields), decoded.where("not ok").select("record.*")


def decoded_ticks(records: DataFrame, topic: str = "telemetry") -> DataFrame:
    return with_fields(records.filter(F.col("topic") == topic), TICK_FIELDS, ("ts", "robot_id"))


def decoded_alerts(records: DataFrame, topic: str = "anomalies") -> DataFrame:
    return with_fields(records.filter(F.col("topic") == topic), ALERT_FIELDS, ("type",))


def decode_ticks(records: DataFrame, topic: str = "telemetry") -> tuple[DataFrame, DataFrame]:
    """Typed ticks of one topic and the records of it that are none: a tick is a JSON object with
    an integer ``ts`` and a text ``robot_id``."""
    return split_decoded(decoded_ticks(records, topic))


def encode_messages(df: DataFrame, key: str | None = "robot_id") -> DataFrame:
    """Rows to broker messages: ``key`` and a JSON ``value`` holding the non-null columns."""
    k = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(k.alias("key"), F.to_json(F.struct(*df.columns)).alias("value"))


def recent_per_topic(records: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` latest records of each topic, ranked from 1.

    ``row_number() <= k`` lets Spark keep only k rows per topic in every map task before
    the shuffle, so a busy topic sends k rows per task, not all its records.
    """
    w = Window.partitionBy("topic").orderBy(F.desc("broker_ts"), F.desc("partition"), F.desc("offset"))
    return (
        records.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("topic", "partition", "offset", "key", "value", "broker_ts", "rank")
    )


def check_contract(records: DataFrame, telemetry: DataFrame, faults: DataFrame) -> DataFrame:
    """Counts of contract violations, one row per (dataset, check), zeros included."""
    msgs = with_parsed(records.filter(F.col("topic") == "telemetry")).filter(is_object(F.col("_v")))
    missing = F.lit(False)
    wrong = F.lit(False)
    for name, kind in TICK_FIELDS:
        k = json_kind(F.col("_v"), name)
        absent = k.isNull() | (k == "VOID")
        missing = missing | absent
        wrong = wrong | (~absent & ~has_kind(k, kind))
    m = msgs.agg(F.count_if(missing).alias("missing_field"), F.count_if(wrong).alias("wrong_type"))
    m = m.select(
        F.explode(
            F.array(
                F.struct(F.lit("telemetry_messages").alias("dataset"), F.lit("missing_field").alias("check"), F.col("missing_field").alias("n")),
                F.struct(F.lit("telemetry_messages").alias("dataset"), F.lit("wrong_type").alias("check"), F.col("wrong_type").alias("n")),
            )
        ).alias("r")
    ).select("r.*")
    states = ("moving", "idle", "blocked", "charging")
    t = telemetry.agg(
        F.count_if(F.col("task_state").isNotNull() & ~F.col("task_state").isin(*states)).alias("n")
    ).select(F.lit("telemetry").alias("dataset"), F.lit("unknown_task_state").alias("check"), "n")
    f = faults.agg(F.count_if(F.col("end_ts") <= F.col("start_ts")).alias("n")).select(
        F.lit("injected_faults").alias("dataset"), F.lit("bad_interval").alias("check"), "n"
    )
    return m.unionByName(t).unionByName(f)
