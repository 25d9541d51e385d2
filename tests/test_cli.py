from __future__ import annotations

import json

import pytest

from feedloom.cli import main
from feedloom.streaming.jobs import read_stored_table
from tests.support import make_response, responses


@pytest.fixture
def landing(spark, tmp_path):
    """Return CLI arguments for a landing zone with one valid entity and one whose snapshot failed."""
    orders = [{"no": 1, "deal_id": 9, "lines": [{"n": 1}]}, {"no": 2, "deal_id": 9}]
    responses_df = responses(
        spark, make_response("order", orders), make_response("person", "", status=500)
    )
    responses_df.write.parquet(f"{tmp_path}/feed_responses.parquet")
    registry = [
        {"name": "order", "dated": True, "rules": {"key": "no"}},
        {"name": "person", "dated": False},
    ]
    (tmp_path / "registry.json").write_text(json.dumps(registry))
    return ["--data", str(tmp_path), "--registry", f"{tmp_path}/registry.json"]


def test_sync_then_list_and_export(spark, landing, tmp_path, capsys):
    tables_dir = f"{tmp_path}/tables"
    assert main(["sync", *landing, "--to-folder", tables_dir], spark) == 1
    assert "orders 2, order_lines 1" in capsys.readouterr().out

    assert main(["lookback", *landing, "--to-folder", tables_dir], spark) == 1
    assert "full history of order" in capsys.readouterr().err

    assert main(["tables", "--from-folder", tables_dir], spark) == 0
    assert (
        main(
            ["export", "--from-folder", tables_dir, "--output", f"{tmp_path}/sheets"],
            spark,
        )
        == 0
    )
    assert "2 tables with 3 rows, 0 failed" in capsys.readouterr().out


def test_stream_resumes_from_output_directory(spark, tmp_path):
    command = [
        "stream",
        "feed-health",
        "--inbox",
        f"{tmp_path}/inbox",
        "--output",
        f"{tmp_path}/health",
    ]
    for n_responses in (1, 2):
        responses(spark, make_response("order", [{}])).write.mode("append").parquet(
            f"{tmp_path}/inbox"
        )
        assert main([*command, "--state-partitions", "2"], spark) == 0
        assert (
            read_stored_table(spark, f"{tmp_path}/health").first().n_responses
            == n_responses
        )


def test_single_entity_syncs_to_spark_catalog(spark, landing):
    assert (
        main(
            [
                "daily",
                *landing,
                "--entity",
                "order",
                "--to-catalog",
                "from_command_line",
            ],
            spark,
        )
        == 0
    )
    assert spark.table("from_command_line.orders").count() == 2


@pytest.mark.parametrize("command", ["extract", "backfill"])
def test_landing_zone_commands_write_output(spark, landing, tmp_path, command):
    assert main([command, *landing, "--output", f"{tmp_path}/out"], spark) == 0
    assert list(tmp_path.glob("out/**/*.parquet"))


def test_invalid_input_prints_error_and_returns_exit_code_1(
    spark, landing, tmp_path, capsys
):
    assert (
        main(
            ["sync", *landing, "--entity", "nothing", "--to-folder", str(tmp_path)],
            spark,
        )
        == 1
    )
    assert (
        main(
            [
                "export",
                "--from-folder",
                f"{tmp_path}/missing",
                "--output",
                str(tmp_path),
            ],
            spark,
        )
        == 1
    )
    (tmp_path / "registry.json").write_text(
        '[{"name": "order", "dated": true, "rules": {"kee": "id"}}]'
    )
    assert main(["sync", *landing, "--to-folder", str(tmp_path)], spark) == 1
    errors = capsys.readouterr().err
    assert all(
        text in errors
        for text in ("not in the registry: nothing", "there is no folder", "'kee'")
    )


def test_sync_requires_destination(spark, landing):
    with pytest.raises(SystemExit):
        main(["lookback", *landing], spark)


def test_builtin_job_writes_result(spark, small_dir, tmp_path):
    assert (
        main(
            ["run", "snapshot_history", "--data", small_dir, "--output", str(tmp_path)],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() > 0
