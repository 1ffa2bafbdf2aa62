"""Fault injection: replay a fault schedule onto recorded telemetry, and label what happened.

The schedule is tiny next to the ticks. It is cut at hour borders and grouped into one sorted
array of faults per robot key and hour, which joins the ticks of that hour alone. Each tick then
applies its active faults in schedule order with ``aggregate`` over the array. A tick stays one
row however many faults overlap it, and a busy robot spreads over many join keys.

The battery collapse keeps a running sum of extra drain per robot; that runs through the
chunked running aggregate, so a robot with a third of all ticks is still split across
tasks. A stuck sensor's frozen value is an as-of lookup done the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlens.functions.columns import ROBOT_KEY
from fleetlens.functions.scans import keyed_previous, keyed_running
from fleetlens.operators.faults import hour_of


# Default parameters of each fault type, used where a schedule leaves a parameter null.
DEFAULT_PARAMS = {
    "thermal_drift": {"ramp_rate_c_per_s": 0.15, "plateau_temp_c": 85.0, "ramp_duration_s": 300.0},
    "current_spike": {"peak_a": 4.5, "rise_time_s": 5.0, "hold_duration_s": 55.0},
    "battery_collapse": {"drain_rate_multiplier": 8.0, "trigger_pct": 60.0},
    "stuck_sensor": {"frozen_channel": "min_obstacle_dist", "freeze_duration_s": 60.0},
    "intermittent_burst": {"channel": "motor_current", "burst_delta": 0.7, "burst_duration_s": 3.0, "burst_interval_s": 15.0},
    "sensor_noise": {"channel": "motor_current"},
}
# Standard deviation of the extra noise a sensor-noise fault adds, per channel.
NOISE_STD = {"motor_temp": 6.0, "motor_current": 0.35, "battery_pct": 3.0}
# Fault types that leave no ground-truth label.
UNLABELLED_TYPES = ("sensor_noise",)

NUMERIC_CHANNELS = (
    "x", "y", "theta", "v_lin", "v_ang", "cmd_v_lin", "cmd_v_ang",
    "battery_pct", "motor_current", "motor_temp", "min_obstacle_dist",
)


def _p(name: str, fault_type: str, fields: set[str]) -> Column:
    """A schedule parameter with its type's default when null or absent."""
    default = F.lit(DEFAULT_PARAMS[fault_type][name])
    return F.coalesce(F.col("params").getField(name), default) if name in fields else default


def schedule(faults: DataFrame, fault_type: str | None = None) -> DataFrame:
    """Distinct scheduled faults with their end (``end_ts``, else the planned duration)."""
    f = faults if fault_type is None else faults.filter(F.col("fault_type") == fault_type)
    end = F.coalesce(
        F.col("end_ts").cast("double"),
        F.col("start_ts") + F.lit(1000.0) * (F.col("end_time_s") - F.col("start_time_s")),
    )
    return (
        f.distinct()
        .filter(F.col("start_ts").isNotNull())
        .select(*ROBOT_KEY, "start_ts", "fault_id", "fault_type", end.alias("end"), "params")
    )


def fault_struct(sched: DataFrame) -> DataFrame:
    """One struct per fault holding every parameter any fault kind needs, defaults filled."""
    t = F.col("fault_type")
    fields = set(sched.schema["params"].dataType.fieldNames())

    def by_type(name, types):
        expr = None
        for ty in types:
            e = _p(name, ty, fields)
            expr = F.when(t == ty, e) if expr is None else expr.when(t == ty, e)
        return expr

    chan = by_type("channel", ["intermittent_burst", "sensor_noise"])
    chan = F.when(t == "stuck_sensor", _p("frozen_channel", "stuck_sensor", fields)).otherwise(chan)
    return sched.select(
        *ROBOT_KEY,
        F.struct(
            F.col("start_ts").alias("start_ts"),
            F.col("fault_id").alias("fault_id"),
            F.col("fault_type").alias("type"),
            F.col("end").alias("end"),
            by_type("ramp_rate_c_per_s", ["thermal_drift"]).cast("double").alias("rate"),
            by_type("plateau_temp_c", ["thermal_drift"]).cast("double").alias("plateau"),
            by_type("peak_a", ["current_spike"]).cast("double").alias("peak"),
            by_type("rise_time_s", ["current_spike"]).cast("double").alias("rise"),
            by_type("drain_rate_multiplier", ["battery_collapse"]).cast("double").alias("mult"),
            chan.cast("string").alias("channel"),
            by_type("burst_delta", ["intermittent_burst"]).cast("double").alias("delta"),
            by_type("burst_interval_s", ["intermittent_burst"]).cast("double").alias("period"),
            by_type("burst_duration_s", ["intermittent_burst"]).cast("double").alias("width"),
            F.lit(None).cast("double").alias("frozen"),
        ).alias("f"),
    )


def attach_faults(telemetry: DataFrame, faults: DataFrame) -> DataFrame:
    """Add ``_active`` to every tick: the faults of its robot key whose interval holds it, in
    schedule order. A tick meets only the faults that reach into its hour."""
    last = F.least(F.col("f.end").cast("double"), telemetry.select(F.max("ts")).scalar().cast("double"))
    by_hour = (
        faults.withColumn("_last", last).where("f.start_ts <= _last")
        .withColumn("_f_hour", F.explode(F.sequence(hour_of(F.col("f.start_ts")), hour_of(F.col("_last")))))
        .groupBy(*[F.col(k).alias(f"_f_{k}") for k in ROBOT_KEY], "_f_hour")
        .agg(F.array_sort(F.collect_list("f")).alias("_near"))
    )
    cond = (
        telemetry["run_id"].eqNullSafe(by_hour["_f_run_id"]) & (telemetry["robot_id"] == by_hour["_f_robot_id"])
        & (hour_of(telemetry["ts"]) == by_hour["_f_hour"])
    )
    j = telemetry.join(by_hour, cond, "left")
    active = F.filter("_near", lambda f: (f["start_ts"] <= F.col("ts")) & (F.col("ts") <= f["end"]))
    none = F.array().cast(j.schema["_near"].dataType)
    return j.withColumn("_active", F.coalesce(active, none)).drop("_near", "_f_hour", "_f_run_id", "_f_robot_id")


def _elapsed(f: Column) -> Column:
    return (F.col("ts") - f["start_ts"]) / 1000.0


def _thermal(acc: Column, f: Column) -> Column:
    ok = acc.isNotNull() & ~F.isnan(acc)
    return F.when(ok, F.round(F.least(f["plateau"], acc + f["rate"] * _elapsed(f)), 2)).otherwise(acc)


def _spike(acc: Column, f: Column) -> Column:
    e = _elapsed(f)
    return F.when(e < f["rise"], F.round(acc + (f["peak"] - acc) * e / f["rise"], 3)).otherwise(F.round(f["peak"], 3))


def _burst(acc: Column, f: Column) -> Column:
    on = F.pmod(_elapsed(f), f["period"]) < f["width"]
    return F.when(on, F.round(acc + f["delta"], 3)).otherwise(acc)


def _noise(acc: Column, f: Column) -> Column:
    """Zero-mean Gaussian noise from a hash of the tick and fault (Box-Muller), so a rerun or
    a retried task adds exactly the same noise."""
    seed = [F.col("run_id"), F.col("robot_id"), F.col("ts"), f["fault_id"]]
    u1 = (F.pmod(F.xxhash64(*seed, F.lit(1)), F.lit(1 << 52)).cast("double") + 1.0) / float((1 << 52) + 1)
    u2 = F.pmod(F.xxhash64(*seed, F.lit(2)), F.lit(1 << 52)).cast("double") / float(1 << 52)
    z = F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * 3.141592653589793 * u2)
    std = F.lit(None).cast("double")
    for ch, s in NOISE_STD.items():
        std = F.when(f["channel"] == ch, F.lit(s)).otherwise(std)
    return F.round(acc + z * std, 3)


def _fold(column: str, kinds: dict) -> Column:
    """Apply the active faults that touch ``column`` to its value, in schedule order."""

    def step(acc, f):
        out = acc
        for kind, fn in kinds.items():
            touches = f["type"] == kind
            if kind in ("intermittent_burst", "sensor_noise", "stuck_sensor"):
                touches = touches & (f["channel"] == column)
            out = F.when(touches, fn(acc, f)).otherwise(out)
        return out

    return F.aggregate("_active", F.col(column).cast("double"), step)


def _stuck(acc: Column, f: Column) -> Column:
    return f["frozen"]


def _channel_value(channel: Column) -> Column:
    m = F.create_map(*[x for c in NUMERIC_CHANNELS for x in (F.lit(c), F.col(c).cast("double"))])
    return F.try_element_at(m, channel)


def with_output_channel(j: DataFrame, faults: DataFrame, default: str) -> DataFrame:
    """Add ``channel``: the one that the tick's last active fault names, else that of its robot
    key's first scheduled fault, else ``default``."""
    first = faults.groupBy(*[F.col(k).alias(f"_f_{k}") for k in ROBOT_KEY]).agg(F.min("f")["channel"].alias("_first"))
    j = j.join(first, j["run_id"].eqNullSafe(first["_f_run_id"]) & (j["robot_id"] == first["_f_robot_id"]), "left")
    last_active = F.try_element_at(F.col("_active"), F.lit(-1))["channel"]
    channel = F.when(F.size("_active") > 0, last_active).otherwise(F.coalesce("_first", F.lit(default)))
    return j.withColumn("channel", channel).drop("_first", "_f_run_id", "_f_robot_id")


def _out(df: DataFrame, *cols) -> DataFrame:
    return df.select("ts", "robot_id", "run_id", (F.size("_active") > 0).alias("active"), *cols)


def inject_thermal_drift(telemetry: DataFrame, faults: DataFrame) -> DataFrame:
    j = attach_faults(telemetry, fault_struct(schedule(faults, "thermal_drift")))
    return _out(j, _fold("motor_temp", {"thermal_drift": _thermal}).alias("motor_temp"))


def inject_current_spike(telemetry: DataFrame, faults: DataFrame) -> DataFrame:
    j = attach_faults(telemetry, fault_struct(schedule(faults, "current_spike")))
    return _out(j, _fold("motor_current", {"current_spike": _spike}).alias("motor_current"))


def inject_intermittent_burst(telemetry: DataFrame, faults: DataFrame) -> DataFrame:
    fs = fault_struct(schedule(faults, "intermittent_burst"))
    j = with_output_channel(attach_faults(telemetry, fs), fs, DEFAULT_PARAMS["intermittent_burst"]["channel"])
    value = F.aggregate(
        "_active",
        _channel_value(F.col("channel")),
        lambda acc, f: F.when(f["channel"] == F.col("channel"), _burst(acc, f)).otherwise(acc),
    )
    return _out(j, "channel", value.alias("value"))


def inject_sensor_noise(telemetry: DataFrame, noise_schedule: DataFrame) -> DataFrame:
    """Extra noise on one channel per noise fault while it is active. ``noise_schedule`` has
    the injected-faults layout, its rows of fault type 'sensor_noise'."""
    fs = fault_struct(schedule(noise_schedule, "sensor_noise"))
    j = with_output_channel(attach_faults(telemetry, fs), fs, DEFAULT_PARAMS["sensor_noise"]["channel"])
    value = F.aggregate(
        "_active",
        _channel_value(F.col("channel")),
        lambda acc, f: F.when(f["channel"] == F.col("channel"), _noise(acc, f)).otherwise(acc),
    )
    return _out(j, "channel", value.alias("value"), _channel_value(F.col("channel")).alias("original"))


def with_frozen_values(telemetry: DataFrame, faults: DataFrame) -> DataFrame:
    """Fill ``f.frozen`` of stuck-sensor faults: the frozen channel's value in the robot key's
    last tick before onset (equal ts: the larger value), null when there is none.

    Onsets are merged into the tick stream as marker rows that sort before ticks of the same
    ts; a chunked running maximum of (ts, value) then reads the last earlier tick at each
    marker. Only the channels some fault freezes are carried.
    """
    stuck = faults.filter(F.col("f.type") == "stuck_sensor")
    channels = [r[0] for r in stuck.select(F.col("f.channel")).distinct().collect() if r[0] in NUMERIC_CHANNELS]
    if not channels:
        return faults
    ticks = telemetry.select(
        *ROBOT_KEY, "ts", F.lit(1).alias("_kind"), F.lit(None).cast("string").alias("_fid"),
        *[F.struct(F.col("ts").alias("t"), F.col(c).cast("double").alias("v")).alias(f"_s_{c}") for c in channels],
    )
    struct_type = ticks.schema[f"_s_{channels[0]}"].dataType
    markers = stuck.select(
        *ROBOT_KEY, F.col("f.start_ts").alias("ts"), F.lit(0).alias("_kind"), F.col("f.fault_id").alias("_fid"),
        *[F.lit(None).cast(struct_type).alias(f"_s_{c}") for c in channels],
    )
    run = keyed_running(
        ticks.unionByName(markers),
        list(ROBOT_KEY),
        ["ts", "_kind"],
        {f"_last_{c}": ("max", F.col(f"_s_{c}")) for c in channels},
    )
    found = run.filter(F.col("_kind") == 0).select(
        *[F.col(k).alias(f"_m_{k}") for k in ROBOT_KEY],
        F.col("_fid").alias("_m_fid"),
        F.create_map(*[x for c in channels for x in (F.lit(c), F.col(f"_last_{c}")["v"])]).alias("_m_vals"),
    )
    cond = (
        faults["run_id"].eqNullSafe(found["_m_run_id"])
        & (faults["robot_id"] == found["_m_robot_id"])
        & (faults["f"]["fault_id"] == found["_m_fid"])
        & (faults["f"]["type"] == "stuck_sensor")
    )
    j = faults.join(found, cond, "left")
    frozen = F.try_element_at(F.col("_m_vals"), F.col("f.channel"))
    return j.select(*ROBOT_KEY, F.col("f").withField("frozen", frozen).alias("f"))


def inject_stuck_sensor(telemetry: DataFrame, faults: DataFrame) -> DataFrame:
    fs = with_frozen_values(telemetry, fault_struct(schedule(faults, "stuck_sensor")))
    j = with_output_channel(attach_faults(telemetry, fs), fs, DEFAULT_PARAMS["stuck_sensor"]["frozen_channel"])
    value = F.aggregate(
        "_active",
        _channel_value(F.col("channel")),
        lambda acc, f: F.when(f["channel"] == F.col("channel"), f["frozen"]).otherwise(acc),
    )
    return _out(j, "channel", value.alias("value"))


def inject_battery_collapse(telemetry: DataFrame, faults: DataFrame) -> DataFrame:
    j = attach_faults(telemetry, fault_struct(schedule(faults, "battery_collapse")))
    return _out(battery_after_collapse(j), F.col("_battery").alias("battery_pct"))


def battery_after_collapse(j: DataFrame) -> DataFrame:
    """Add ``_battery`` to ticks carrying ``_active``: the battery after the extra drain of
    active battery collapses, summed per robot key in (ts, higher battery first) order on the
    original values and kept after the fault ends; a null battery stays null.

    The extra drain of a row is (multiplier - 1) times its drop from the row before, with the
    multiplier of the last active collapse, and none while charging.
    """
    b = F.col("battery_pct").cast("double")
    has = j.filter(b.isNotNull()).withColumn("_nb", -b).withColumn("_ts_state", F.coalesce(F.col("task_state"), F.lit("")))
    rest = j.filter(b.isNull()).withColumn("_battery", b)
    order = ["ts", "_nb", "_ts_state"]
    d = keyed_previous(has, list(ROBOT_KEY), order, b, "_prev_b")
    mult = F.try_element_at(F.filter("_active", lambda f: f["type"] == "battery_collapse"), F.lit(-1))["mult"]
    drain = F.greatest(F.lit(0.0), F.coalesce(F.col("_prev_b") - b, F.lit(0.0)))
    charging = F.coalesce(F.col("task_state") == "charging", F.lit(False))
    extra = F.when(mult.isNotNull() & ~charging, (mult - 1.0) * drain).otherwise(F.lit(0.0))
    # copies of a row (same ts and battery) all see the drain their group carries
    summed = keyed_running(d, list(ROBOT_KEY), ["ts", "_nb"], {"_extra": ("sum", extra)}, peers=True)
    done = summed.withColumn("_battery", F.round(F.greatest(F.lit(0.0), b - F.col("_extra")), 2))
    cols = j.columns + ["_battery"]
    return done.select(*cols).unionByName(rest.select(*cols))


def apply_schedule(telemetry: DataFrame, faults: DataFrame) -> DataFrame:
    """Telemetry with every scheduled fault applied to its robot's ticks while active, in
    schedule order, plus ``active`` (any fault applied) and ``fault_ids`` (those that did)."""
    fs = with_frozen_values(telemetry, fault_struct(schedule(faults)))
    j = attach_faults(telemetry, fs)
    j = battery_after_collapse(j).withColumn("battery_pct", F.col("_battery"))
    kinds = {"stuck_sensor": _stuck, "intermittent_burst": _burst, "sensor_noise": _noise}
    # only the channels some fault names are folded, which keeps the generated code small
    named = {r[0] for r in fs.select(F.col("f.channel")).distinct().collect()}
    touched = [c for c in NUMERIC_CHANNELS if c in named or c in ("motor_temp", "motor_current")]
    per_column = {c: {k: fn for k, fn in kinds.items()} for c in touched}
    per_column["motor_temp"]["thermal_drift"] = _thermal
    per_column["motor_current"]["current_spike"] = _spike
    out = j
    for c in touched:
        out = out.withColumn(c, _fold(c, per_column[c]))
    return out.select(
        *[F.col(c) for c in telemetry.columns],
        (F.size("_active") > 0).alias("active"),
        F.transform("_active", lambda f: f["fault_id"]).alias("fault_ids"),
    )


def run_starts(telemetry: DataFrame) -> DataFrame:
    return telemetry.groupBy("run_id").agg(F.min("ts").alias("run_start"))


def fault_ground_truth(faults: DataFrame, telemetry: DataFrame, chunk_ms: int = 3_600_000) -> DataFrame:
    """Labels of real fault activity from a planned schedule.

    A tick is active when its seconds since its run's first tick lie within the planned
    [start_time_s, end_time_s]. A label runs from the first active tick to the robot key's
    first later tick that is not active, else to the robot key's last tick. Both ends are
    forward as-of lookups: the ticks of the boundary's hour of that robot, then the first
    tick of the robot's next non-empty hour from a per-hour summary.
    """
    sched = (
        faults.filter(~F.col("fault_type").isin(*UNLABELLED_TYPES))
        .select(*ROBOT_KEY, "fault_id", "fault_type", "start_time_s", "end_time_s")
        .distinct()
    )
    starts = run_starts(telemetry)
    s = sched.join(starts, sched["run_id"].eqNullSafe(starts["run_id"]), "inner").drop(starts["run_id"])
    s = s.withColumn("_lo", F.col("run_start") + 1000.0 * F.col("start_time_s")).withColumn(
        "_hi", F.col("run_start") + 1000.0 * F.col("end_time_s")
    )
    # a null run_id is a run of its own
    starts = starts.withColumnRenamed("run_id", "_start_run")
    ticks = telemetry.select(*ROBOT_KEY, "ts").join(starts, F.col("run_id").eqNullSafe(F.col("_start_run"))).drop("_start_run")
    ticks = ticks.withColumn("_chunk", F.floor(F.col("ts") / chunk_ms))
    ticks = ticks.withColumn("_sec", (F.col("ts") - F.col("run_start")) / 1000.0)
    first = _first_tick(s, ticks, "_lo", lambda t: t("_sec") >= F.col("start_time_s"), chunk_ms, "start_ts")
    first = first.filter(F.col("start_ts").isNotNull() & ((F.col("start_ts") - F.col("run_start")) / 1000.0 <= F.col("end_time_s")))
    after = _first_tick(first, ticks, "_hi", lambda t: t("_sec") > F.col("end_time_s"), chunk_ms, "end_ts")
    last = telemetry.groupBy(*[F.col(k).alias(f"_l_{k}") for k in ROBOT_KEY]).agg(F.max("ts").alias("_last"))
    cond = after["run_id"].eqNullSafe(last["_l_run_id"]) & (after["robot_id"] == last["_l_robot_id"])
    out = after.join(last, cond, "left")
    return out.select(
        *ROBOT_KEY, "fault_id", "fault_type", F.col("start_ts").cast("long"),
        F.coalesce(F.col("end_ts"), F.col("_last")).cast("long").alias("end_ts"),
    )


#: What tells the rows of a planned schedule apart.
FAULT_KEY = ("run_id", "robot_id", "fault_id", "fault_type", "start_time_s", "end_time_s")


def _first_tick(s: DataFrame, ticks: DataFrame, bound: str, pred, chunk_ms: int, name: str) -> DataFrame:
    """Add ``name``: the robot key's first tick meeting ``pred`` at or after time ``bound``.

    ``pred`` receives a function mapping a tick column name to the renamed tick column."""
    sc = s.withColumn("_bchunk", F.floor(F.col(bound) / chunk_ms)).withColumn("_sid", F.struct(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in FAULT_KEY]))
    t = ticks.select(*[F.col(c).alias(f"_t_{c}") for c in ticks.columns])
    cond = (
        F.col("run_id").eqNullSafe(F.col("_t_run_id")) & (F.col("robot_id") == F.col("_t_robot_id"))
        & (F.col("_bchunk") == F.col("_t__chunk")) & pred(lambda c: F.col(f"_t_{c}"))
    )
    same = sc.join(t, cond, "left").groupBy("_sid").agg(F.min("_t_ts").alias("_same"))
    summary = ticks.groupBy(*[F.col(k).alias(f"_u_{k}") for k in ROBOT_KEY], F.col("_chunk").alias("_u_chunk")).agg(
        F.min("ts").alias("_u_min")
    )
    cond2 = (
        F.col("run_id").eqNullSafe(F.col("_u_run_id")) & (F.col("robot_id") == F.col("_u_robot_id"))
        & (F.col("_u_chunk") > F.col("_bchunk"))
    )
    later = sc.join(summary, cond2, "left").groupBy("_sid").agg(F.min("_u_min").alias("_later"))
    out = sc.join(same, "_sid").join(later, "_sid")
    return out.withColumn(name, F.coalesce(F.col("_same"), F.col("_later"))).drop("_same", "_later", "_bchunk", "_sid")


def resolve_fault_schedule(requests: DataFrame, roster: DataFrame, seed: int = 0) -> DataFrame:
    """Turn fault requests (run_id, request_no, robot_id, fault_type, start_time_s,
    duration_s) into a schedule.

    Each request gets fault id ``GEN<request_no>``, a planned interval (start 0 and duration
    60 s when missing) and its type's default parameters. A request naming 'random', no robot
    or a robot missing from the run's roster gets a roster robot picked by a seeded hash of
    the run and request number, so the choice is stable across reruns. A request for a type of
    fault that doesn't exist is an error, since nothing would be injected for it.
    """
    known = roster.select("run_id", F.col("robot_id").alias("_known"), F.lit(True).alias("_is_known")).distinct()
    r = requests.join(
        known,
        requests["run_id"].eqNullSafe(known["run_id"]) & (requests["robot_id"] == known["_known"]),
        "left",
    ).drop(known["run_id"])
    ranked = roster.select("run_id", "robot_id", "seq").distinct().withColumn(
        "_pos", F.row_number().over(Window.partitionBy("run_id").orderBy("seq", "robot_id")) - 1
    )
    sizes = ranked.groupBy(F.col("run_id").alias("_s_run")).agg(F.count("*").alias("_n"))
    r = r.join(sizes, r["run_id"].eqNullSafe(sizes["_s_run"]), "left")
    need = F.col("_is_known").isNull()
    r = r.withColumn("_pick", F.when(need, F.pmod(F.xxhash64(F.lit(seed), F.col("run_id"), F.col("request_no")), F.col("_n"))))
    pick = ranked.select(F.col("run_id").alias("_p_run"), F.col("robot_id").alias("_p_robot"), "_pos")
    r = r.join(pick, r["run_id"].eqNullSafe(pick["_p_run"]) & (r["_pick"] == pick["_pos"]), "left")
    start = F.coalesce(F.col("start_time_s").cast("double"), F.lit(0.0))
    dur = F.coalesce(F.col("duration_s").cast("double"), F.lit(60.0))
    return r.select(
        "run_id",
        F.concat(F.lit("GEN"), F.col("request_no").cast("string")).alias("fault_id"),
        F.when(need, F.col("_p_robot")).otherwise(F.col("robot_id")).alias("robot_id"),
        F.when(F.col("fault_type").isin(*DEFAULT_PARAMS), F.col("fault_type"))
        .otherwise(F.raise_error(F.concat(F.lit("unknown fault type: "), F.coalesce("fault_type", F.lit("null")))))
        .alias("fault_type"),
        start.alias("start_time_s"),
        (start + dur).alias("end_time_s"),
        default_params(F.col("fault_type")).alias("params"),
    )


def default_params(fault_type: Column) -> Column:
    """The parameter struct of the injected-faults table with ``fault_type``'s defaults."""
    names = [
        "ramp_rate_c_per_s", "plateau_temp_c", "ramp_duration_s", "peak_a", "rise_time_s",
        "hold_duration_s", "drain_rate_multiplier", "trigger_pct", "frozen_channel",
        "freeze_duration_s", "channel", "burst_delta", "burst_duration_s", "burst_interval_s",
    ]
    fields = []
    for n in names:
        kind = "string" if n in ("frozen_channel", "channel") else "double"
        expr = F.lit(None).cast(kind)
        for ty, ps in DEFAULT_PARAMS.items():
            if n in ps:
                expr = F.when(fault_type == ty, F.lit(ps[n]).cast(kind)).otherwise(expr)
        fields.append(expr.alias(n))
    return F.struct(*fields)
