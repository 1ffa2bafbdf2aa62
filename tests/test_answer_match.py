from fleetlens.operators import evaluation as EV


def _rows(spark, qid, rows, cols):
    return EV.answer_rows(qid, spark.createDataFrame(rows, cols))


def test_rows_match_in_any_column_numbers_within_tolerance(spark):
    # made-up answers to three made-up questions
    exp = _rows(spark, "q1", [("R1", 35.2), ("R2", 36.0)], "robot string, t double").unionByName(
        _rows(spark, "q2", [(5,)], "n long")).unionByName(_rows(spark, "q3", [("A",)], "k string"))
    act = _rows(spark, "q1", [(35.6, "R1", 9), (36.4, "R2", 1), (1.0, "R9", 0)], "t double, robot string, x long").unionByName(
        _rows(spark, "q2", [(6,)], "n long")).unionByName(_rows(spark, "q3", [("a",)], "k string"))
    got = {r.question_id: r.matched for r in EV.answers_match(exp, act).collect()}
    assert got == {"q1": True, "q2": False, "q3": False}
    small = _rows(spark, "q4", [(-1.5e-5,)], "v double")
    assert EV.answers_match(small, _rows(spark, "q4", [(0.2,)], "v double")).first().matched
    acc = EV.accuracy(EV.answers_match(exp, act)).first()
    assert (acc.questions, acc.matched) == (3, 1)
