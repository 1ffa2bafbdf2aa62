"""Small column expressions used throughout the package."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROBOT_KEY = ("run_id", "robot_id")

TELEMETRY_COLUMNS = (
    "ts", "robot_id", "run_id", "x", "y", "theta", "v_lin", "v_ang", "cmd_v_lin", "cmd_v_ang",
    "battery_pct", "motor_current", "motor_temp", "min_obstacle_dist", "task_state",
    "current_edge", "goal_node",
)

PREDICTION_COLUMNS = (
    "predicted_at_ts", "robot_id", "run_id", "channel", "current_value", "slope_per_min",
    "critical_threshold", "predicted_crossing_ts", "lead_time_s", "n_points", "model",
)


def clean(c: Column | str) -> Column:
    """The value as a double with NaN turned into null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col.cast("double"), F.lit(None).cast("double"))


def key_match(left: DataFrame, right: DataFrame, keys=ROBOT_KEY) -> Column:
    """Null-safe equality of key columns, so a null run equals a null run."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def utc_text_to_timestamp(c: Column | str) -> Column:
    """Parse "YYYY-MM-DD HH:MM:SS" text written in UTC, whatever the session zone."""
    col = F.col(c) if isinstance(c, str) else c
    return F.to_timestamp(F.concat(col, F.lit(" +0000")), "yyyy-MM-dd HH:mm:ss Z")


def ms_to_timestamp(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.timestamp_millis(col)


def timestamp_to_ms(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.unix_millis(col)


def round_half_away(c: Column, places: int) -> Column:
    """Round half away from zero on the scaled binary value, as most numeric libraries do
    (Spark's ``round`` rounds the decimal text of a double instead)."""
    scale = float(10**places)
    return F.signum(c) * F.floor(F.abs(c) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)
