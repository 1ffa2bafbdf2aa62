import pytest
from pyspark.errors import PySparkException

from fleetlens.plans import history as P
from fleetlens.sources.tables import scratch_dir
from tests.conftest import assert_same, duck

CASES = [
    ("message_count", P.MESSAGE_COUNT_SQL, False),
    ("robot_count", P.ROBOT_COUNT_SQL, False),
    ("avg_temp_by_robot", P.AVG_TEMP_BY_ROBOT_SQL, False),
    ("anomalies_by_type", P.ANOMALIES_BY_TYPE_SQL, False),
    ("health_alert_count", P.HEALTH_ALERT_COUNT_SQL, False),
    ("unhealthy_robot_count", P.UNHEALTHY_ROBOT_COUNT_SQL, False),
    ("faults_by_type", P.FAULTS_BY_TYPE_SQL, False),
    ("faults_by_robot", P.FAULTS_BY_ROBOT_SQL, False),
    ("avg_fault_duration", P.AVG_FAULT_DURATION_SQL, False),
    ("most_urgent_prediction", P.MOST_URGENT_PREDICTION_SQL, True),
    ("predicted_robot_count", P.PREDICTED_ROBOT_COUNT_SQL, False),
    ("avg_value_by_channel", P.AVG_VALUE_BY_CHANNEL_SQL, False),
    ("livelock_count", P.LIVELOCK_COUNT_SQL, False),
    ("deadlock_count", P.DEADLOCK_COUNT_SQL, False),
    ("busiest_robot", P.BUSIEST_ROBOT_SQL, True),
    ("top_fault_type", P.TOP_FAULT_TYPE_SQL, True),
    ("temp_breach_count", P.TEMP_BREACH_COUNT_SQL, False),
    ("current_breach_count", P.CURRENT_BREACH_COUNT_SQL, False),
    ("imminent_prediction_count", P.IMMINENT_PREDICTION_COUNT_SQL, False),
    ("faults_with_avg_temp", P.FAULTS_WITH_AVG_TEMP_SQL, False),
    ("fleet_avg_current", P.FLEET_AVG_CURRENT_SQL, False),
    ("fault_type_count", P.FAULT_TYPE_COUNT_SQL, False),
    ("low_battery_readings", P.LOW_BATTERY_READINGS_SQL, False),
    ("breaches_by_robot", P.BREACHES_BY_ROBOT_SQL, True),
    ("thermal_fault_params", P.THERMAL_FAULT_PARAMS_SQL, False),
    ("deadlocks_on_edge", P.DEADLOCKS_ON_EDGE_SQL, False),
    ("prediction_sample", P.PREDICTION_SAMPLE_SQL, True),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_history_question_matches_sql(spark, sf001, name, sql, ordered):
    got = getattr(P, name)(spark, sf001)
    assert_same(got, duck(sf001).execute(sql).fetchall(), ordered=ordered)


def test_history_on_odd_rows(spark):
    from tests.conftest import data_root

    odd = data_root() + "/odd"
    for name, sql, ordered in CASES:
        assert_same(getattr(P, name)(spark, odd), duck(odd).execute(sql).fetchall(), ordered=ordered)


def test_query_history_caps_rows(spark, sf001):
    df = P.query_history(spark, sf001, "SELECT * FROM telemetry")
    assert df.count() == 500


def test_only_queries_run(spark, sf0001):
    assert P.query_history(spark, sf0001, "WITH t AS (SELECT 1 AS a) SELECT a, a FROM t -- note\n;").collect() == [(1, 1)]
    for text in ("CREATE OR REPLACE TEMP VIEW telemetry AS SELECT 1", "DROP TABLE telemetry", "SET x = 1", "INSERT INTO telemetry SELECT 1"):
        with pytest.raises(PySparkException):
            P.query_history(spark, sf0001, text)


def test_every_stored_answer_is_judged(spark, sf0001):
    verdicts = P.answer_verdicts(spark, sf0001, scratch_dir(spark, "test")).collect()
    answers = {r.answer_id: r for r in spark.read.parquet(f"{sf0001}/generated_sql.parquet").collect()}
    assert sorted(v.answer_id for v in verdicts) == sorted(answers)
    matched = {answers[v.answer_id].sql for v in verdicts if v.matched}
    assert "SELECT COUNT(*) AS n FROM telemetry" in matched and len(matched) > 10
    assert all(not v.matched for v in verdicts if v.error)
