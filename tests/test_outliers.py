import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from fleetlens.operators import outliers as OU
from fleetlens.plans import outliers as P
from fleetlens.plans.monitoring import health_alerts
from fleetlens.streaming.health import monitor_health
from tests.conftest import data_root


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    d = os.path.join(data_root(), "sf0.01")
    path = str(tmp_path_factory.mktemp("model") / "forest")
    trained = P.train_outlier_model(spark, d, path)
    return d, path, trained


def test_about_two_percent_of_training_rows_flagged(model):
    _, _, trained = model
    share = trained.agg(F.avg(F.col("flagged").cast("double"))).first()[0]
    assert 0.015 <= share <= 0.025


def test_stored_model_is_reloaded_not_retrained(spark, model):
    d, path, trained = model
    stored = spark.read.parquet(path).inputFiles()
    again = P.train_outlier_model(spark, d, path)
    a = sorted((r.ts, r.robot_id, round(r.score, 12)) for r in trained.collect())
    b = sorted((r.ts, r.robot_id, round(r.score, 12)) for r in again.collect())
    assert a == b
    assert spark.read.parquet(path).inputFiles() == stored


def test_far_readings_are_flagged_and_equal_rows_agree(spark, model):
    d, path, _ = model
    forest, threshold = P.fit(spark, d, path)
    base = dict(ts=1, robot_id="R1", run_id=None, motor_temp=35.0, motor_current=1.5, battery_pct=70.0,
                v_lin=0.2, min_obstacle_dist=2.0)
    # made-up readings: a hot motor, a current spike, and repeats of one ordinary row
    rows = [Row(**{**base, "motor_temp": 85.0}), Row(**{**base, "motor_current": 4.5}),
            Row(**{**base, "v_lin": None, "min_obstacle_dist": None}), Row(**{**base, "battery_pct": None})]
    rows += [Row(**base) for _ in range(50)]
    df = spark.createDataFrame(rows, "ts long, robot_id string, run_id string, motor_temp double, motor_current double, "
                                     "battery_pct double, v_lin double, min_obstacle_dist double").repartition(7)
    rows_far = [Row(**{**base, "motor_temp": 85.0, "motor_current": 4.5, "battery_pct": 5.0, "v_lin": 1.5,
                       "min_obstacle_dist": 0.0})]
    far = spark.createDataFrame(rows_far, df.schema)
    assert P.if_anomaly(forest, threshold)(far).first().if_anomaly == 1
    scores = {r.motor_temp: r.score for r in OU.with_scores(df.filter("motor_current = 1.5 and battery_pct = 70"), forest).collect()}
    assert scores[85.0] > scores[35.0]
    got = P.if_anomaly(forest, threshold)(df).collect()
    flags = [(r.motor_temp, r.motor_current, r.battery_pct, r.if_anomaly) for r in got]
    assert (35.0, 1.5, None, 0) in flags
    plain = {f for f in flags if f[:3] == (35.0, 1.5, 70.0)}
    assert len({f[3] for f in plain}) == 1


def test_threshold_is_the_exact_quantile(spark):
    scores = spark.range(1000).selectExpr("(id * 7 % 1000) / 1000D as score").repartition(5)
    assert OU.threshold_of(scores, 0.98) == 0.979
    assert OU.threshold_of(spark.range(50).selectExpr("0.5D as score")) == 0.5


def test_forest_does_not_depend_on_partitioning(spark, sf0001):
    ticks = spark.read.parquet(f"{sf0001}/telemetry.parquet")
    one, many = (sorted(map(str, OU.train(ticks.repartition(n)).collect())) for n in (1, 7))
    assert one == many


def test_monitor_feeds_alerts_and_fleet_state_and_resumes(spark, model, tmp_path):
    d, path, _ = model
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    alerts = monitor_health(spark, d, path, out, checkpoint)
    hard = health_alerts(spark, d)
    with_reason = alerts.filter(F.size("threshold_reasons") > 0).drop("if_anomaly")
    assert with_reason.exceptAll(hard).count() == 0 and hard.exceptAll(with_reason).count() == 0
    feed = spark.read.parquet(f"{out}/fleet_state")
    assert feed.count() == spark.read.parquet(f"{d}/telemetry.parquet").count()
    assert feed.filter("health_anomaly").count() == alerts.count()
    assert monitor_health(spark, d, path, out, checkpoint).count() == alerts.count()


def test_training_scores_its_rows_once(spark, sf0001, tmp_path, monkeypatch):
    calls, with_scores = [], OU.with_scores
    monkeypatch.setattr(OU, "with_scores", lambda *args: calls.append(args) or with_scores(*args))
    trained = P.train_outlier_model(spark, sf0001, str(tmp_path / "model"))
    assert len(calls) == 1
    again = P.train_outlier_model(spark, sf0001, str(tmp_path / "model"))  # with the stored model
    assert sorted(map(str, trained.collect())) == sorted(map(str, again.collect()))
