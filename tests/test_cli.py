"""Tests for the command-line interface."""

import pytest

from starmill.cli import get_jobs, main
from starmill.operators.constraints import ConstraintViolation
from starmill.plans.medals.sql import ATHLETE_DIMENSION
from tests.support.compare import assert_matches_sql


def test_list_describes_every_job(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == get_jobs().keys()


def test_run_writes_warehouse_tables_and_output(spark, small_data, warehouse, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "run",
            "dim_athlete",
            "--data",
            small_data,
            "--warehouse",
            warehouse.folder.root,
            "--output",
            output_path,
        ]
    )
    assert_matches_sql(warehouse.read("dim_athlete"), ATHLETE_DIMENSION, small_data)
    assert_matches_sql(spark.read.parquet(output_path), ATHLETE_DIMENSION, small_data)


def test_report_prints_result_and_rejects_warehouse_option(spark, small_data, capsys):
    main(["run", "cube_top_discipline", "--data", small_data])
    assert "top_discipline" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(
            [
                "run",
                "cube_top_discipline",
                "--data",
                small_data,
                "--warehouse",
                "anywhere",
            ]
        )


def test_parameter_types_are_inferred_from_defaults(spark, small_data, capsys):
    main(
        [
            "run",
            "cube_adhoc_query",
            "--data",
            small_data,
            "--set",
            'measures=["top_model"]',
            "--set",
            "levels=[]",
        ]
    )
    assert "top_model" in capsys.readouterr().out
    main(
        [
            "run",
            "top_discipline_in_region",
            "--data",
            small_data,
            "--set",
            "region=Nowhere",
        ]
    )
    assert "true" not in capsys.readouterr().out
    main(["run", "target_mail", "--data", small_data, "--set", "as_of=2020-01-31"])
    with pytest.raises(ConstraintViolation):
        main(["run", "check_rules", "--data", small_data, "--set", "strict=true"])
