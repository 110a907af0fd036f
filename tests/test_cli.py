"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from slopewise.cli import main
from slopewise.jobs import all_jobs
from slopewise.storage.tables import Workspace
from tests.support.sequential import train_final_weights
from tests.support.tables import Tables


def test_list_prints_all_jobs(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_jobs()
    )


def test_run_applies_settings_and_writes_result(spark, data_root, tmp_path):
    main(
        [
            "run",
            "preview",
            "--data",
            str(data_root / "sf0.001"),
            "--output",
            str(tmp_path),
            "--set",
            "count=7",
        ]
    )
    assert Workspace(spark, tmp_path).table("result").read().count() == 7


@pytest.mark.parametrize(
    ("table", "examples", "columns"),
    [
        ("observations", "flat", "--features v1 v2 --label w --repeats"),
        ("examples", "vectors", "--features features --width 12"),
    ],
)
def test_fit_trains_on_any_table(spark, data_root, tmp_path, table, examples, columns):
    t = Tables(data_root / "sf0.001")
    path_args = [
        "--table",
        str(t.folder / f"{table}.parquet"),
        "--output",
        str(tmp_path),
    ]
    main(
        [
            "fit",
            "momentum",
            *path_args,
            *columns.split(),
            "--set",
            "learning_rate=1e-7",
            "momentum=0.5",
            "blocks=4",
        ]
    )
    weights = Workspace(spark, tmp_path).table("result").read().first().weights
    assert weights == pytest.approx(
        train_final_weights(
            getattr(t, examples), "momentum", 1e-7, blocks=4, momentum=0.5
        )
    )


@pytest.mark.parametrize(
    "command",
    [
        "run preview --data . --set colour=1",
        "fit sgd --table . --features a --set learning_rate=-1",
    ],
)
def test_invalid_arguments_exit_before_spark_starts(command):
    with pytest.raises(SystemExit):
        main(command.split())
