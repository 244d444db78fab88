"""End-to-end test of the load, train and score CLI commands."""

from orderlens.cli import main
from orderlens.jobs.model_store import ModelStore
from orderlens.sources.parquet import table_path
from tests.support.builders import collect_sorted_tuples


def test_load_train_and_score(spark, tiny_dir, storage, capsys, caplog):
    assert main(["load", table_path(tiny_dir, "raw_orders"), storage]) == 0
    assert main(["score", storage, storage]) == 1
    assert (
        main(
            [
                "train",
                storage,
                storage,
                "--trees",
                "2",
                "--no-gate",
                "--recency-from",
                "cutoff",
            ]
        )
        == 0
    )
    assert main(["score", storage, storage, "--shift", "-30"]) == 0

    assert "ScoringRun(run_id=1, model_id=1" in capsys.readouterr().out
    for message in (
        "no model is active",
        "report=importance",
        "probabilities:",
        "segments:",
        "drift:",
    ):
        assert message in caplog.text
    assert collect_sorted_tuples(
        ModelStore(spark, storage).scoring_runs.read(), "f_start", "f_end"
    ) == [(30, 0)]
