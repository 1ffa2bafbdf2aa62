"""Remediation jobs: commands per alert episode, robot lifecycles and reserve hand-off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import remediation as RE
from fleetlens.sources.tables import Tables

REMEDIATION_COMMANDS_SQL = """
WITH a AS (SELECT run_id, robot_id, ts,
             CASE WHEN type = 'health' AND len(threshold_reasons) > 0 THEN 'freeze'
                  WHEN type = 'early_warning' THEN 'go_to_repair' END AS command
           FROM anomalies WHERE regexp_full_match(robot_id, '^R[0-9]+$') AND ts IS NOT NULL),
aa AS (SELECT * FROM a WHERE command IS NOT NULL),
ep AS (SELECT aa.*, (SELECT count(*) FROM operator_actions o WHERE o.run_id IS NOT DISTINCT FROM aa.run_id
          AND o.robot_id = aa.robot_id AND o.action IN ('return_to_service', 'decommission') AND o.ts < aa.ts) AS episode
       FROM aa),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, robot_id, episode
        ORDER BY ts, CASE WHEN command = 'freeze' THEN 0 ELSE 1 END) AS rn FROM ep)
SELECT run_id, robot_id, ts, command, CASE WHEN command = 'go_to_repair' THEN 'REPAIR-1' END AS target_node
FROM r WHERE rn = 1
"""
ROBOT_LIFECYCLE_SQL = f"""
WITH c AS ({REMEDIATION_COMMANDS_SQL}),
ev AS (SELECT run_id, robot_id, ts, command AS event, 1 AS o FROM c
       UNION SELECT DISTINCT run_id, robot_id, ts, action, 0 FROM operator_actions
       WHERE regexp_full_match(robot_id, '^R[0-9]+$'))
SELECT run_id, robot_id, ts, event, o = 1 AS latched,
  max(CASE WHEN event = 'decommission' THEN 1 ELSE 0 END) OVER (PARTITION BY run_id, robot_id ORDER BY ts, o, event
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) = 1 AS hidden,
  CASE WHEN event = 'go_to_repair' THEN 'REPAIR-1' WHEN event = 'return_to_service' THEN 'RESERVE-1' END AS target_node
FROM ev
"""


def remediation_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One command per alert episode of each physical robot."""
    t = Tables(spark, tables_dir)
    return RE.remediation_commands(t.anomalies, t.operator_actions)


def robot_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State of each physical robot after every command and operator action."""
    t = Tables(spark, tables_dir)
    return RE.robot_lifecycle(RE.remediation_commands(t.anomalies, t.operator_actions), t.operator_actions)


def assign_reserves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reserve that takes over each repaired robot's mission, if one is eligible."""
    t = Tables(spark, tables_dir)
    commands = RE.remediation_commands(t.anomalies, t.operator_actions)
    return RE.assign_reserves(commands, t.operator_actions, t.fleet_roster, t.missions, t.telemetry)


def remediation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every remediation from its command to the robot's release."""
    t = Tables(spark, tables_dir)
    commands = RE.remediation_commands(t.anomalies, t.operator_actions)
    handed_over = RE.assign_reserves(commands, t.operator_actions, t.fleet_roster, t.missions, t.telemetry)
    return RE.remediation_report(commands, t.operator_actions, handed_over, t.telemetry, t.road_nodes)
