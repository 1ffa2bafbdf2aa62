import json

from fleetlens.sources import experiments as EX


def test_document_round_trip(spark, tmp_path):
    # a made-up experiment document in the pretty-printed one-per-file layout
    doc = {
        "run_id": "night-shift", "experiment_id": "cold-hall", "duration_s": 2400, "repair_node": "workshop",
        "reserve_node": "garage",
        "fleet": [{"robot_id": "mole", "model": "tug", "start_node": "gate-7"}, {"robot_id": "vole", "model": "lift", "start_node": "garage"}],
        "tasks": [{"robot_id": "mole", "start_time_s": 31, "goal_sequence": ["shelf-2", "gate-7", "shelf-5"]}],
        "fault_schedule": [{"fault_id": "hot", "robot_id": "vole", "fault_type": "thermal_drift", "start_time_s": 400,
                            "end_time_s": 725, "params": {"ramp_rate_c_per_s": 0.4, "plateau_temp_c": 71}}],
        "ignored": {"anything": 1},
    }
    (tmp_path / "exp.json").write_text(json.dumps(doc, indent=2))
    docs = EX.read_documents(spark, str(tmp_path))
    assert [tuple(r) for r in EX.roster(docs).collect()] == [
        ("night-shift", "mole", "tug", "gate-7", 1), ("night-shift", "vole", "lift", "garage", 2),
    ]
    m = EX.missions(docs).first()
    assert (m.robot_id, m.start_time_s, m.goal_sequence) == ("mole", 31.0, ["shelf-2", "gate-7", "shelf-5"])
    f = EX.fault_schedule(docs).first()
    assert (f.fault_id, f.end_time_s, f.params.ramp_rate_c_per_s, f.params.peak_a) == ("hot", 725.0, 0.4, None)
    one = EX.load_experiment(docs).first()
    assert one.run_id == "night-shift" and len(one.roster) == 2 and len(one.fault_schedule) == 1
