"""Tests for each CLI command, using a small shared output folder."""

from __future__ import annotations

import json

import pytest

from starcart.cli import REPORTS, main
from starcart.sinks.output import OutputFolder
from starcart.workspace import unique_name
from tests.small_shop import DOCUMENTS, read_output_snapshot, write_input_files

NOON = "2025-03-05T12:00:00Z"


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("cli")
    main(
        [
            "load",
            "--input-dir",
            write_input_files(base_dir / "input"),
            "--output-dir",
            str(base_dir / "output"),
        ]
    )
    return str(base_dir / "output")


@pytest.fixture
def run(loaded, capsys):
    def run_command(*args, output_dir=loaded):
        capsys.readouterr()
        main([*map(str, args), "--output-dir", str(output_dir)])
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize(
    "wrong", [["--since", "2025-03-01", "--last-processed"], ["--since", "March"]]
)
def test_invalid_arguments_exit_with_usage_error(wrong):
    with pytest.raises(SystemExit, match="2"):
        main(["load", "--input-dir", "input", *wrong])


@pytest.mark.parametrize("name", REPORTS)
def test_report_prints_table(run, name):
    assert run("report", name).startswith("+--")


def test_sql_results_can_be_saved(spark, run, tmp_path):
    query = "SELECT country, sum(qty) AS units FROM dim_user JOIN fact_order USING (user_id) GROUP BY country"
    run("sql", query, "--save", tmp_path / "units")
    assert dict(spark.read.parquet(str(tmp_path / "units")).collect()) == {
        "NA": 4,
        "UNKNOWN": 4,
    }


def test_inspect_shows_state_raw_copies_and_rows(run):
    stdout = run("inspect")
    assert all(
        text in stdout
        for text in ("Loaded up to 2025-03-03", "orders_", "fact_order", "ann@x.test")
    )


def test_maintenance_commands_respect_date_range(run, tmp_path):
    warehouse_command = [
        "warehouse",
        "--database",
        unique_name("cli"),
        "--location",
        tmp_path,
        "--analyze",
    ]
    for command in (["compact"], warehouse_command):
        stdout = run(*command, "--first-date", "2025-03-02")
        assert "2025-03-02" in stdout and "2025-03-01" not in stdout


def test_charts_and_run_history(run, tmp_path):
    run("charts", "--save-dir", tmp_path)
    assert len(list(tmp_path.glob("charts/chart=*"))) == 11
    assert "raw_copy" in run("runs", "--phases") and "25.0% of the documents" in run(
        "runs"
    )


def test_rejects_are_listed_and_repair_is_noop_for_consistent_mart(run, tmp_path):
    assert "missing_created_at" in run("rejects")
    assert (
        run("repair", "--input-dir", write_input_files(tmp_path / "input")).count(
            "kept"
        )
        == 3
    )


def test_task_prints_json_report(run, tmp_path):
    args = [
        "--input-dir",
        write_input_files(tmp_path / "input"),
        "--run-time",
        "2025-03-05T06:00:00",
    ]
    assert json.loads(run("task", "extract_users", *args, output_dir=tmp_path)) == {
        "rows": 3
    }


def test_streaming_output_matches_batch_load(spark, run, loaded, tmp_path):
    input_dir = write_input_files(tmp_path / "input")
    feed_rows = [
        {"doc_seq": doc_seq, "fetched_at": NOON, "payload": json.dumps(document)}
        for doc_seq, document in enumerate(DOCUMENTS)
    ]
    (tmp_path / "input/order_feed").mkdir()
    (tmp_path / "input/order_feed/pull.json").write_text(
        "\n".join(map(json.dumps, feed_rows))
    )
    run("stream", "star", "--input-dir", input_dir, output_dir=tmp_path)
    assert read_output_snapshot(
        OutputFolder(spark, str(tmp_path))
    ) == read_output_snapshot(OutputFolder(spark, loaded)) | {"state": None}


@pytest.mark.parametrize(
    ("job", "source", "row", "table", "rows"),
    [
        (
            "reject-rate",
            "order_feed",
            {"doc_seq": 1, "fetched_at": NOON},
            "reject_rates",
            6,
        ),
        (
            "user-history",
            "user_extracts",
            {"user_id": "ann", "extracted_at": NOON},
            "dim_user_history",
            1,
        ),
        (
            "product-history",
            "product_extracts",
            {"sku": "mug", "extracted_at": NOON},
            "dim_product_history",
            1,
        ),
    ],
)
def test_other_streaming_jobs_use_documented_paths(
    spark, run, tmp_path, job, source, row, table, rows
):
    (tmp_path / source).mkdir()
    (tmp_path / source / "first.json").write_text(json.dumps(row))
    run("stream", job, "--input-dir", tmp_path, output_dir=tmp_path / "output")
    assert spark.read.parquet(str(tmp_path / "output" / table)).count() == rows
