"""Per-tick health scoring: hard-limit reasons, the fleet-state feed and alert routing.

Everything here is a row-local expression, so it runs unchanged on a streaming
DataFrame and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import TELEMETRY_COLUMNS
from fleetlens.functions.rules import DEFAULT_RULES, any_breach, threshold_reasons

HEALTH_COLUMNS = ("type", "ts", "robot_id", "run_id", "threshold_reasons", "motor_temp", "motor_current", "battery_pct")

FEED_COLUMNS = tuple(c for c in TELEMETRY_COLUMNS if c not in ("cmd_v_lin", "cmd_v_ang"))


def with_reasons(telemetry: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    return telemetry.withColumn("threshold_reasons", threshold_reasons(rules))


def health_alerts(telemetry: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """One alert per tick past a hard limit, naming the breached channels in rule order.

    There is no debouncing: repeated ticks give repeated alerts.
    """
    return (
        with_reasons(telemetry, rules)
        .filter(F.size("threshold_reasons") > 0)
        .select(F.lit("health").alias("type"), *HEALTH_COLUMNS[1:])
    )


def fleet_state_feed(telemetry: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Every tick without the commanded speeds, plus the hard-limit health flag."""
    return telemetry.select(*FEED_COLUMNS, any_breach(rules).alias("health_anomaly"))


def alert_routes() -> Column:
    """Consumers of an alert: remediation for breaches and warnings, the live feed for
    warnings and locks; model-only health alerts and unknown kinds go nowhere."""
    has_reason = F.coalesce(F.size("threshold_reasons") > 0, F.lit(False))
    return (
        F.when((F.col("type") == "health") & has_reason, F.array(F.lit("remediation")))
        .when(F.col("type") == "early_warning", F.array(F.lit("remediation"), F.lit("feed")))
        .when(F.col("type").isin("livelock", "deadlock"), F.array(F.lit("feed")))
        .otherwise(F.array().cast("array<string>"))
    )


def route_alerts(anomalies: DataFrame) -> DataFrame:
    return anomalies.select(
        "type", "ts", "robot_id", "run_id", F.explode(alert_routes()).alias("route")
    )
