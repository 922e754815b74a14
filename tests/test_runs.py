"""Run parameters from configurations made up for the test."""

from levelshift.plans import runs


def test_run_parameters_keep_only_values_of_their_type(spark):
    confs = ['{"penalty": 10, "model": "l2"}', '{"penalty": 2.5e1}', '{"penalty": "10", "model": 5}', "{broken", None, "[1]", '{"penalty": null, "model": null}']
    made = spark.createDataFrame([(i, "2025-03-01", c) for i, c in enumerate(confs)], "run_id long, ds string, conf string")
    got = [(r.penalty, r.model) for r in runs.run_parameters(made).orderBy("run_id").collect()]
    assert got == [(10.0, "l2"), (25.0, None), *[(None, None)] * 5]
