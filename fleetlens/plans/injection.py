"""Fault injection jobs: scheduled faults replayed onto recorded telemetry, and their labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.session import tasks_of_bounded_rows
from fleetlens.operators import faults as FA
from fleetlens.operators import forecast as FC
from fleetlens.operators import inject as IN
from fleetlens.sources.tables import Tables, ensure_checkpoint_dir

FAULT_GROUND_TRUTH_SQL = """
WITH s AS (SELECT DISTINCT run_id, robot_id, fault_id, fault_type, start_time_s, end_time_s
           FROM injected_faults WHERE fault_type <> 'sensor_noise'),
rs AS (SELECT run_id, min(ts) AS run_start FROM telemetry GROUP BY run_id),
t AS (SELECT t.run_id, t.robot_id, t.ts, (t.ts - rs.run_start) / 1000.0 AS sec
      FROM telemetry t JOIN rs ON rs.run_id IS NOT DISTINCT FROM t.run_id),
st AS (SELECT s.*, (SELECT min(t.ts) FROM t WHERE t.run_id IS NOT DISTINCT FROM s.run_id
         AND t.robot_id = s.robot_id AND t.sec >= s.start_time_s AND t.sec <= s.end_time_s) AS start_ts FROM s)
SELECT run_id, robot_id, fault_id, fault_type, start_ts,
  coalesce((SELECT min(t.ts) FROM t WHERE t.run_id IS NOT DISTINCT FROM st.run_id AND t.robot_id = st.robot_id
              AND t.ts > st.start_ts AND NOT (t.sec >= st.start_time_s AND t.sec <= st.end_time_s)),
           (SELECT max(t.ts) FROM t WHERE t.run_id IS NOT DISTINCT FROM st.run_id AND t.robot_id = st.robot_id)) AS end_ts
FROM st WHERE start_ts IS NOT NULL
"""


def _t(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return t.telemetry, t.injected_faults


def inject_thermal_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature ramps from each thermal-drift onset up to its plateau."""
    return IN.inject_thermal_drift(*_t(spark, tables_dir))


def inject_current_spike(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rises linearly to each spike's peak, then holds."""
    return IN.inject_current_spike(*_t(spark, tables_dir))


def inject_battery_collapse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Battery drain multiplied while a collapse is active; the loss persists."""
    return IN.inject_battery_collapse(*_t(spark, tables_dir))


def inject_stuck_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A channel holds its last value from before each stuck-sensor onset."""
    return IN.inject_stuck_sensor(*_t(spark, tables_dir))


def inject_intermittent_burst(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fixed offset added for a few seconds in every interval of a burst fault."""
    return IN.inject_intermittent_burst(*_t(spark, tables_dir))


def inject_fault_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scheduled fault applied to its robot's ticks while active, in schedule order."""
    return IN.apply_schedule(*_t(spark, tables_dir))


def fault_ground_truth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels of actual fault activity from the planned schedule."""
    telemetry, faults = _t(spark, tables_dir)
    return IN.fault_ground_truth(faults, telemetry)


def forecast_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast lead times on ramps of known rate against the true ones, for every channel, with the
    channel's mean absolute error in ``mae_s``."""
    ensure_checkpoint_dir(spark)
    detail = FC.ramp_errors(FA.nominal_history(*_t(spark, tables_dir))).checkpoint()
    return detail.join(detail.groupBy("channel").agg(F.avg(F.abs("error_s")).alias("mae_s")), "channel").select(*detail.columns, "mae_s")


def fault_injection_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inject the whole fault schedule, run every detector on the result and score each
    alert kind against the ground-truth labels of the same schedule.

    One row per alert kind: confusion counts over robots, precision, recall and F-score.
    """
    from fleetlens.operators import evaluation as EV
    from fleetlens.plans.detection import all_anomalies

    t = Tables(spark, tables_dir)
    telemetry, faults = t.telemetry, t.injected_faults
    ensure_checkpoint_dir(spark)
    with tasks_of_bounded_rows(spark, telemetry.count()):
        # the injected ticks feed four detectors: materialise them once in the shared
        # checkpoint folder instead of replaying the injection in every branch
        injected = IN.apply_schedule(telemetry, faults).drop("active", "fault_ids").checkpoint()
        alerts = all_anomalies(injected, t.road_nodes, t.road_edges).checkpoint()
        labels = IN.fault_ground_truth(faults, telemetry).checkpoint()
    # a deadlock alert names its robots in a list
    names = F.when(F.col("robot_id").isNull(), F.col("robots")).otherwise(F.array("robot_id"))
    alerts = alerts.withColumn("robot_id", F.explode_outer(names))
    outcomes = None
    for kind in ("health", "early_warning", "livelock", "deadlock"):
        o = EV.detection_outcomes(injected, alerts, labels, kind).withColumn("kind", F.lit(kind))
        outcomes = o if outcomes is None else outcomes.unionByName(o)
    return EV.detection_scores(outcomes, by=["kind"])
