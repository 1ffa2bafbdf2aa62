"""History questions as jobs over a folder of tables, with DuckDB reference SQL.

Each job takes (spark, tables_dir). The ``*_SQL`` constants state the same answer in
plain SQL over views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import evaluation as EV
from fleetlens.operators import history as H
from fleetlens.sources.tables import Tables, read_sink, scratch_dir

_CLEAN_TEMP = "CASE WHEN isnan(motor_temp) THEN NULL ELSE motor_temp END"
_CLEAN_CURRENT = "CASE WHEN isnan(motor_current) THEN NULL ELSE motor_current END"
_PRED_COLS = (
    "predicted_at_ts, robot_id, run_id, channel, current_value, slope_per_min, critical_threshold, "
    "predicted_crossing_ts, lead_time_s, n_points, model"
)
_TEL_COLS = (
    "ts, robot_id, run_id, x, y, theta, v_lin, v_ang, cmd_v_lin, cmd_v_ang, battery_pct, motor_current, "
    "motor_temp, min_obstacle_dist, task_state, current_edge, goal_node"
)

MESSAGE_COUNT_SQL = "SELECT count(*) AS n FROM telemetry"
ROBOT_COUNT_SQL = "SELECT count(DISTINCT robot_id) AS n FROM telemetry"
AVG_TEMP_BY_ROBOT_SQL = f"SELECT robot_id, avg({_CLEAN_TEMP}) AS avg_temp FROM telemetry GROUP BY robot_id"
ANOMALIES_BY_TYPE_SQL = "SELECT type, count(*) AS n FROM anomalies GROUP BY type"
HEALTH_ALERT_COUNT_SQL = "SELECT count(*) AS n FROM anomalies WHERE type = 'health'"
UNHEALTHY_ROBOT_COUNT_SQL = "SELECT count(DISTINCT robot_id) AS n FROM anomalies WHERE type = 'health'"
FAULTS_BY_TYPE_SQL = "SELECT fault_type, count(*) AS n FROM injected_faults GROUP BY fault_type"
FAULTS_BY_ROBOT_SQL = "SELECT robot_id, count(*) AS n FROM injected_faults GROUP BY robot_id"
AVG_FAULT_DURATION_SQL = "SELECT avg(end_time_s - start_time_s) AS avg_duration_s FROM injected_faults"
MOST_URGENT_PREDICTION_SQL = (
    f"SELECT {_PRED_COLS} FROM predictions WHERE lead_time_s IS NOT NULL "
    "ORDER BY lead_time_s, robot_id, channel, predicted_at_ts LIMIT 1"
)
PREDICTED_ROBOT_COUNT_SQL = "SELECT count(DISTINCT robot_id) AS n FROM predictions"
AVG_VALUE_BY_CHANNEL_SQL = "SELECT channel, avg(current_value) AS avg_value FROM predictions GROUP BY channel"
LIVELOCK_COUNT_SQL = "SELECT count(*) AS n FROM anomalies WHERE type = 'livelock'"
DEADLOCK_COUNT_SQL = "SELECT count(*) AS n FROM anomalies WHERE type = 'deadlock'"
BUSIEST_ROBOT_SQL = (
    "SELECT robot_id, count(*) AS n FROM telemetry WHERE robot_id IS NOT NULL "
    "GROUP BY robot_id ORDER BY n DESC, robot_id LIMIT 1"
)
TOP_FAULT_TYPE_SQL = (
    "SELECT fault_type, count(*) AS n FROM injected_faults GROUP BY fault_type "
    "ORDER BY n DESC, fault_type NULLS LAST LIMIT 1"
)
TEMP_BREACH_COUNT_SQL = (
    "SELECT count(*) AS n FROM anomalies WHERE type = 'health' AND list_contains(threshold_reasons, 'motor_temp')"
)
CURRENT_BREACH_COUNT_SQL = (
    "SELECT count(*) AS n FROM anomalies WHERE type = 'health' AND list_contains(threshold_reasons, 'motor_current')"
)
IMMINENT_PREDICTION_COUNT_SQL = "SELECT count(*) FILTER (WHERE lead_time_s < 300) AS n FROM predictions"
FAULTS_WITH_AVG_TEMP_SQL = f"""
WITH f AS (SELECT robot_id, count(*) AS n_faults FROM injected_faults GROUP BY robot_id),
     t AS (SELECT robot_id, avg({_CLEAN_TEMP}) AS avg_temp, count(*) AS n_ticks FROM telemetry GROUP BY robot_id)
SELECT f.robot_id, n_faults, avg_temp, n_faults * n_ticks AS n_pairs FROM f JOIN t ON f.robot_id = t.robot_id
"""
FLEET_AVG_CURRENT_SQL = f"SELECT avg({_CLEAN_CURRENT}) AS avg_current FROM telemetry"
FAULT_TYPE_COUNT_SQL = "SELECT count(DISTINCT fault_type) AS n FROM injected_faults"
LOW_BATTERY_READINGS_SQL = (
    f"SELECT {_TEL_COLS} FROM telemetry WHERE battery_pct < 20 AND NOT isnan(battery_pct) "
    "ORDER BY ts DESC, robot_id NULLS FIRST, run_id NULLS FIRST, battery_pct NULLS FIRST LIMIT 50"
)
BREACHES_BY_ROBOT_SQL = (
    "SELECT robot_id, count(*) AS n FROM anomalies WHERE type = 'health' "
    "AND list_contains(threshold_reasons, 'motor_temp') GROUP BY robot_id ORDER BY n DESC, robot_id NULLS FIRST"
)
THERMAL_FAULT_PARAMS_SQL = (
    "SELECT fault_id, robot_id, run_id, start_time_s, end_time_s, params.plateau_temp_c AS plateau_temp_c, "
    "params.ramp_rate_c_per_s AS ramp_rate_c_per_s FROM injected_faults WHERE fault_type = 'thermal_drift'"
)
DEADLOCKS_ON_EDGE_SQL = "SELECT count(*) AS n FROM anomalies WHERE type = 'deadlock' AND current_edge = 'A05-A06'"
PREDICTION_SAMPLE_SQL = (
    f"SELECT {_PRED_COLS} FROM predictions "
    "ORDER BY predicted_at_ts, robot_id, channel, run_id NULLS FIRST, lead_time_s LIMIT 5"
)


def message_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.message_count(Tables(spark, tables_dir).telemetry)


def robot_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.robot_count(Tables(spark, tables_dir).telemetry)


def avg_temp_by_robot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.avg_temp_by_robot(Tables(spark, tables_dir).telemetry)


def anomalies_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.anomalies_by_type(Tables(spark, tables_dir).anomalies)


def health_alert_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.count_of_type(Tables(spark, tables_dir).anomalies, "health")


def unhealthy_robot_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.unhealthy_robot_count(Tables(spark, tables_dir).anomalies)


def faults_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.faults_by_type(Tables(spark, tables_dir).injected_faults)


def faults_by_robot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.faults_by_robot(Tables(spark, tables_dir).injected_faults)


def avg_fault_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.avg_fault_duration(Tables(spark, tables_dir).injected_faults)


def most_urgent_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.most_urgent_prediction(Tables(spark, tables_dir).predictions)


def predicted_robot_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.predicted_robot_count(Tables(spark, tables_dir).predictions)


def avg_value_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.avg_value_by_channel(Tables(spark, tables_dir).predictions)


def livelock_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.count_of_type(Tables(spark, tables_dir).anomalies, "livelock")


def deadlock_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.count_of_type(Tables(spark, tables_dir).anomalies, "deadlock")


def busiest_robot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.busiest_robot(Tables(spark, tables_dir).telemetry)


def top_fault_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.top_fault_type(Tables(spark, tables_dir).injected_faults)


def temp_breach_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.breach_count(Tables(spark, tables_dir).anomalies, "motor_temp")


def current_breach_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.breach_count(Tables(spark, tables_dir).anomalies, "motor_current")


def imminent_prediction_count(spark: SparkSession, tables_dir: str, s: float = 300.0) -> DataFrame:
    return H.imminent_prediction_count(Tables(spark, tables_dir).predictions, s)


def faults_with_avg_temp(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return H.faults_with_avg_temp(t.injected_faults, t.telemetry)


def fleet_avg_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.fleet_avg_current(Tables(spark, tables_dir).telemetry)


def fault_type_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.fault_type_count(Tables(spark, tables_dir).injected_faults)


def low_battery_readings(spark: SparkSession, tables_dir: str, pct: float = 20.0, k: int = 50) -> DataFrame:
    return H.low_battery_readings(Tables(spark, tables_dir).telemetry, pct, k)


def breaches_by_robot(spark: SparkSession, tables_dir: str, channel: str = "motor_temp") -> DataFrame:
    return H.breaches_by_robot(Tables(spark, tables_dir).anomalies, channel)


def thermal_fault_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.thermal_fault_params(Tables(spark, tables_dir).injected_faults)


def deadlocks_on_edge(spark: SparkSession, tables_dir: str, edge: str = "A05-A06") -> DataFrame:
    return H.deadlocks_on_edge(Tables(spark, tables_dir).anomalies, edge)


def prediction_sample(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return H.prediction_sample(Tables(spark, tables_dir).predictions, k)


HISTORY_VIEWS = ("telemetry", "anomalies", "injected_faults", "predictions")

DEFAULT_QUESTION = (
    "SELECT type, count(*) AS n, count(DISTINCT robot_id) AS robots FROM anomalies GROUP BY type ORDER BY type"
)


def query_history(
    spark: SparkSession, tables_dir: str, sql: str = DEFAULT_QUESTION, limit: int | None = 500
) -> DataFrame:
    """Run one query over the four history tables, capped at ``limit`` rows (None: all).

    The text is read as a subquery, where only a query can stand: a statement that would create or
    change anything fails before it runs. The views are refreshed on every call so newly archived
    files are seen. The row cap is part of the service: it bounds what a caller can pull back to the
    Spark driver.
    """
    t = Tables(spark, tables_dir)
    for name in HISTORY_VIEWS:
        t.read(name).createOrReplaceTempView(name)
    answer = spark.sql(f"SELECT * FROM (\n{sql.strip().rstrip(';')}\n)")
    return answer if limit is None else answer.limit(limit)


#: The questions that stored answers are about, each with the job that answers it.
QUESTIONS = {
    job.__name__: job
    for job in (
        message_count, robot_count, avg_temp_by_robot, anomalies_by_type, health_alert_count, unhealthy_robot_count,
        faults_by_type, faults_by_robot, avg_fault_duration, most_urgent_prediction, predicted_robot_count,
        avg_value_by_channel, livelock_count, deadlock_count, busiest_robot, top_fault_type, temp_breach_count,
        current_breach_count, imminent_prediction_count, faults_with_avg_temp, fleet_avg_current, fault_type_count,
        low_battery_readings, breaches_by_robot, thermal_fault_params, deadlocks_on_edge, prediction_sample,
    )
}


def answer_verdicts(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Per row of ``generated_sql``: whether the text's result holds the rows of the job that answers
    the question, and why it gave none: (answer_id, question_id, matched, error).

    Each different text runs once. Its rows are written under ``folder``, so one that fails while it
    runs costs only its own answer.
    """
    answers = Tables(spark, tables_dir).generated_sql
    texts = answers.where("sql is not null").select("question_id", "sql").distinct().collect()  # one row per text, a fixed set
    errors = []
    for question in sorted({r["question_id"] for r in texts} & set(QUESTIONS)):
        EV.answer_rows(question, QUESTIONS[question](spark, tables_dir)).write.mode("append").parquet(f"{folder}/expected")
    for number, (question, sql) in enumerate(sorted(texts)):
        key = f"{question}/{number}"
        try:
            EV.answer_rows(key, query_history(spark, tables_dir, sql, limit=None)).write.parquet(f"{folder}/given/answer={number}")
            errors.append((question, sql, key, None))
        except PySparkException as exc:
            errors.append((question, sql, key, exc.getCondition() or "failed"))
    outcome = spark.createDataFrame(errors, "question_id string, sql string, key string, error string")
    row = "question_id string, values array<string>, row_no long"
    expected, given = (read_sink(spark, f"{folder}/{side}", spark.createDataFrame([], row)) for side in ("expected", "given"))
    asked = outcome.where("error is null").select("key", "question_id").join(expected, "question_id").drop("question_id")
    matches = EV.answers_match(asked.withColumnRenamed("key", "question_id"), given.drop("answer")).withColumnRenamed("question_id", "key")
    judged = outcome.join(matches, "key", "left")
    return answers.select("answer_id", "question_id", "sql").join(judged, ["question_id", "sql"], "left").select(
        "answer_id", "question_id", F.coalesce(F.col("error").isNull() & F.col("matched"), F.lit(False)).alias("matched"),
        F.when(F.col("sql").isNull(), "no answer").otherwise(F.col("error")).alias("error"),
    )


def question_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of stored answers that match: questions asked, matched, accuracy."""
    return EV.accuracy(answer_verdicts(spark, tables_dir, scratch_dir(spark, "answers")))
