"""Test the reports that plans write alongside their results."""

from collections import Counter

from orderlens.plans.features import training_dataset
from orderlens.plans.scores import score_decisions
from tests.support.builders import collect_sorted_tuples, write_table


def test_reports_every_model_without_valid_threshold(spark, tmp_path, storage, caplog):
    write_table(
        tmp_path,
        "training_runs",
        ({"model_id": n, "threshold": 1.5 if n else 0.5} for n in range(61)),
    )
    scores = (
        {"customerid": 1, "model_id": n, "run_id": n, "probability": 0.5}
        for n in range(61)
    )
    write_table(tmp_path, "customer_scores", scores)
    score_decisions(spark, str(tmp_path), storage)

    assert collect_sorted_tuples(
        spark.read.parquet(f"{storage}/models_without_threshold"), "model_id"
    ) == [(n,) for n in range(1, 61)]
    assert f"60 rows are stored at {storage}" in caplog.text


def test_reports_training_set_class_balance(spark, tiny_dir, storage):
    label_counts = Counter(
        str(row.target) for row in training_dataset(spark, tiny_dir, storage).collect()
    )

    assert collect_sorted_tuples(
        spark.read.parquet(f"{storage}/class_balance").drop("kind")
    ) == sorted(label_counts.items())
