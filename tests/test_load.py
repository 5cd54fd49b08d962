"""End-to-end tests for the batch load, run as a single job and as scheduler tasks."""

from __future__ import annotations

import hashlib
import json
import re
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pandas as pd
import pytest

from starcart.plans.accounting import summarize_order_files, classify_rejects
from starcart.plans.batch import BatchCounts, open_batch
from starcart.plans.inputs import OrderSource, read_inputs
from starcart.plans.load import run_load
from starcart.plans.monitoring import read_phase_history, read_run_history
from starcart.plans.repair import repair_dates
from starcart.plans.settings import LoadSettings
from starcart.plans.tasks import TASK_NAMES, StagedRun, TaskOrderError
from starcart.sinks.output import OutputFolder
from starcart.sinks.takeover import IncompleteMartError
from starcart.sources.whole_files import UnreadableFilesError
from tests.small_shop import DOCUMENTS, read_output_snapshot, write_input_files
from tests.support import (
    read_data_files,
    day,
    make_feed_df,
    make_order,
    get_physical_plan,
    collect_rows,
    parse_utc,
)

REJECTS_SCHEMA = "file_id STRING, doc_no INT, reject_reason STRING, payload STRING"
NEWER_DOCUMENTS = [
    make_order("o7", "2025-03-03T01:00:00Z", user_id="cy"),
    make_order("o8", "2025-03-05"),
    make_order("too late", "2025-03-01"),
]


@pytest.fixture
def settings(tmp_path):
    return LoadSettings(write_input_files(tmp_path / "input"), str(tmp_path / "output"))


@pytest.fixture
def output(spark, settings):
    return OutputFolder(spark, settings.output_dir)


@pytest.fixture(scope="module")
def full_load(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("full")
    output = OutputFolder(spark, str(base_dir / "output"))
    return (
        run_load(
            spark, LoadSettings(write_input_files(base_dir / "input"), output.path)
        ),
        output,
    )


def prepare_incremental_load(spark, base_dir):
    """Run a full load, add more orders to the input, and return the settings for the next incremental run."""
    settings = LoadSettings(
        write_input_files(base_dir / "input"), str(base_dir / "output")
    )
    run_load(spark, settings)
    write_input_files(base_dir / "input", DOCUMENTS + NEWER_DOCUMENTS)
    return replace(settings, last_processed=True)


@pytest.fixture(scope="module")
def after_increment(spark, tmp_path_factory):
    settings = prepare_incremental_load(spark, tmp_path_factory.mktemp("increment"))
    run_load(spark, settings, budgets={"transform": 0.0})
    return OutputFolder(spark, settings.output_dir)


def test_full_load_builds_star_schema(full_load):
    star = full_load[1].curated.read()
    columns = (
        "order_id",
        "user_id",
        "sku",
        "qty",
        "line_total",
        "amount",
        "currency",
        "order_date",
        "promo_code",
    )
    assert sorted(collect_rows(star.fact_order, *columns)) == [
        ("o1", "ann", "kettle", 2, 21, 21, "USD", day("2025-03-01"), None),
        (
            "o2",
            "bob",
            "mug",
            3,
            Decimal("7.5"),
            Decimal("7.5"),
            "EUR",
            day("2025-03-02"),
            "SPRING",
        ),
        ("o2", "bob", "pan", 1, 0, Decimal("7.5"), "EUR", day("2025-03-02"), "SPRING"),
        ("o3", "ann", "kettle", 2, 21, 21, "USD", day("2025-03-03"), None),
    ]
    assert sorted(collect_rows(star.dim_user)) == [
        (
            "ann",
            "ann@x.test",
            parse_utc("2024-01-15"),
            "NA",
            parse_utc("2025-03-01T10:00:00"),
        ),
        ("bob", "unknown@example.com", None, "UNKNOWN", parse_utc("2025-03-02")),
        (
            "dee",
            "unknown@example.com",
            None,
            "UNKNOWN",
            parse_utc("2025-03-04T08:00:00"),
        ),
    ]
    assert sorted(collect_rows(star.dim_product)) == [
        ("kettle", "Kettle", "Kitchen", Decimal("10.5")),
        ("mug", "Unknown Product", "UNKNOWN", 0),
        ("pan", "Unknown Product", "UNKNOWN", 0),
    ]


def test_full_load_accounts_for_every_document(full_load):
    run_record, output = full_load
    dates = [day("2025-03-01"), day("2025-03-02"), day("2025-03-03")]
    assert run_record.counts == BatchCounts(
        8, 0, {"missing_created_at": 1, "no_items": 1}, 2, 4, 4, 1, dates
    )
    assert run_record.alerts == ["25.0% of the documents were rejected"]
    assert output.state.date() == dates[-1]
    assert [
        json.loads(content)
        for (content,) in collect_rows(output.raw.read("content STRING"), "content")
    ] == [DOCUMENTS]
    rejects = sorted(
        collect_rows(
            output.rejects.read(REJECTS_SCHEMA), "doc_no", "reject_reason", "payload"
        )
    )
    assert [
        (doc_no, reason, json.loads(payload)) for doc_no, reason, payload in rejects
    ] == [
        (7, "missing_created_at", DOCUMENTS[6]),
        (8, "no_items", DOCUMENTS[7]),
    ]


def test_rerun_is_idempotent_except_for_new_raw_copy(
    spark, settings, output, full_load
):
    run_load(spark, settings)
    run_load(spark, settings)
    assert read_output_snapshot(output) == read_output_snapshot(full_load[1])
    assert len(output.raw.names()) == 2


def test_load_supports_non_local_file_systems(spark, tmp_path, full_load):
    write_input_files(tmp_path / "input")
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.shop.link./data", tmp_path.as_uri()
    )
    settings = LoadSettings(
        "viewfs://shop/data/input", "viewfs://shop/data/output", last_processed=True
    )
    run_load(spark, settings)
    run_load(spark, settings)
    assert read_output_snapshot(
        OutputFolder(spark, settings.output_dir)
    ) == read_output_snapshot(full_load[1])


def test_since_is_inclusive_and_skips_earlier_documents_without_rejecting_them(
    spark, settings, output
):
    counts = run_load(spark, replace(settings, since="2025-03-02")).counts
    assert (counts.before_since, counts.rejected) == (4, {"missing_created_at": 1})
    assert output.curated.fact_order.dates() == [day("2025-03-02"), day("2025-03-03")]
    first_order_dates = dict(
        collect_rows(output.curated.dim_user.read(), "user_id", "first_order_date")
    )
    assert first_order_dates["ann"] == parse_utc("2025-03-03T23:59:59")


@pytest.mark.parametrize(
    "wrong",
    [
        {"since": since}
        for since in ("", "yesterday", "2025-02-30", "2025-03-01T10:00:00", "20250301")
    ]
    + [{"since": "2025-03-01", "last_processed": True}, {"dimensions": "append"}]
    + [{"merge": True, "dimensions": "replace"}],
)
def test_invalid_settings_raise_on_construction(wrong):
    with pytest.raises(ValueError):
        LoadSettings("input", "output", **wrong)


@pytest.mark.parametrize("name", ["orders.json", "users.csv", "products.csv"])
def test_missing_source_writes_only_a_failed_run_record(spark, settings, output, name):
    Path(settings.input_dir, name).unlink()
    with pytest.raises(FileNotFoundError):
        run_load(spark, settings)
    (record_path,) = Path(output.path).rglob("*.*")
    assert name in json.loads(record_path.read_text())["traceback"]
    assert collect_rows(
        read_run_history(output), "status", "failed_phase", "documents"
    ) == [("failed", "extract", None)]


def test_empty_batch_writes_no_tables_or_state(spark, settings, output, caplog):
    run_record = run_load(spark, replace(settings, since="2030-01-01"))
    assert (
        "no fact rows were loaded" in run_record.alerts
        and "no rows for dim_user" in caplog.text
    )
    assert not Path(output.curated.path).exists() and output.state.read() is None


def test_future_dated_order_triggers_alert(spark, settings):
    write_input_files(Path(settings.input_dir), [make_order(created_at="2999-03-01")])
    [alert] = run_load(spark, settings).alerts
    assert "dated 2999-03-01" in alert


def test_unreadable_files_are_quarantined_unless_strict(
    spark, settings, output, full_load
):
    # Simulate a truncated download.
    Path(settings.input_dir, "more_orders.json").write_text(
        json.dumps(NEWER_DOCUMENTS)[:-1]
    )
    with pytest.raises(UnreadableFilesError, match="more_orders.json"):
        run_load(spark, replace(settings, strict=True))
    assert not Path(output.curated.path).exists()

    run_load(spark, settings)
    assert read_output_snapshot(output) == read_output_snapshot(full_load[1])
    quarantined_df = output.rejects.read(REJECTS_SCHEMA).where(
        "reject_reason = 'unreadable_file'"
    )
    assert collect_rows(quarantined_df, "payload") == [
        (json.dumps(NEWER_DOCUMENTS)[:-1],)
    ]


def test_incremental_load_reprocesses_watermark_date_and_keeps_older_rows(
    after_increment,
):
    star = after_increment.curated.read()
    assert {order_id for (order_id,) in collect_rows(star.fact_order, "order_id")} == {
        "o1",
        "o2",
        "o3",
        "o7",
        "o8",
    }
    first_order_dates = dict(collect_rows(star.dim_user, "user_id", "first_order_date"))
    assert first_order_dates.keys() == {
        "ann",
        "bob",
        "cy",
        "dee",
    } and first_order_dates["ann"] == parse_utc("2025-03-01T10:00:00")
    assert after_increment.state.date() == day("2025-03-05")


@pytest.mark.parametrize("as_tasks", [False, True])
def test_merge_upserts_late_and_updated_documents_from_partial_input(
    spark, settings, output, as_tasks
):
    run_load(spark, settings)
    changes = [
        make_order("late", "2025-03-01"),
        make_order("o2", "2025-03-03"),
        make_order("o3", "2025-02-01"),
        make_order("o1", amount=1),
    ]
    write_input_files(Path(settings.input_dir), changes)
    merge_settings = replace(settings, merge=True)
    if as_tasks:
        StagedRun(spark, merge_settings, parse_utc("2025-03-05")).run_all()
    else:
        run_load(spark, merge_settings)
    assert sorted(
        collect_rows(
            output.curated.fact_order.read(), "order_id", "order_date", "amount"
        )
    ) == [
        ("late", day("2025-03-01"), 21),
        ("o1", day("2025-03-01"), 21),
        ("o2", day("2025-03-03"), 21),
        ("o3", day("2025-03-03"), 21),
    ]
    assert sorted(collect_rows(output.curated.dim_user.read(), "user_id")) == [
        ("ann",),
        ("dee",),
    ]
    assert collect_rows(output.curated.dim_product.read(), "sku") == [("kettle",)]


def test_merge_detects_rows_written_by_regular_load_since_last_merge(
    spark, settings, output
):
    for created_at, merge in (
        ("2025-03-01", True),
        ("2025-03-03", False),
        ("2025-03-02", True),
        ("2025-03-04", True),
    ):
        write_input_files(Path(settings.input_dir), [make_order("o1", created_at)])
        run_load(spark, replace(settings, merge=merge))
    assert collect_rows(output.curated.fact_order.read(), "order_date") == [
        (day("2025-03-04"),)
    ]


def test_incremental_load_falls_back_to_full_load_on_invalid_state(
    spark, settings, output, full_load, caplog
):
    Path(output.path).mkdir()
    Path(output.state.path).write_text('{"last_processed_date": "2025-13-01"}')
    run_load(spark, replace(settings, last_processed=True))
    assert "processing everything" in caplog.text
    assert read_output_snapshot(output) == read_output_snapshot(full_load[1])


@pytest.mark.parametrize("stop_at", ["transform", "dim_user", "fact_order", "state"])
def test_restart_after_failure_matches_uninterrupted_run(
    spark, tmp_path, after_increment, stop_at
):
    settings = prepare_incremental_load(spark, tmp_path)
    output = OutputFolder(spark, settings.output_dir)
    state_before = output.state.read()
    partition_before = read_data_files(
        f"{output.curated.fact_order.path}/order_date=2025-03-01"
    )

    def inject_failure(phase):
        if phase == stop_at:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        run_load(spark, settings, on_phase=inject_failure)
    assert output.state.read() == state_before
    run_load(spark, settings)
    assert read_output_snapshot(output) == read_output_snapshot(after_increment)
    assert (
        read_data_files(f"{output.curated.fact_order.path}/order_date=2025-03-01")
        == partition_before
    )


def test_phase_durations_are_checked_against_budgets_and_previous_runs(after_increment):
    history = (
        read_phase_history(after_increment)
        .orderBy("run_name", "phase_no")
        .toArrow()
        .to_pylist()
    )
    first_run, second_run = history[:8], history[8:]
    assert [phase["expected_seconds"] for phase in first_run] == [None] * 8
    assert all(phase["expected_seconds"] is not None for phase in second_run)
    assert next(phase for phase in second_run if phase["phase"] == "transform")[
        "slow_alert"
    ]


def test_phase_metrics_count_only_newly_written_data(after_increment):
    table = after_increment.curated.fact_order
    files = [
        file
        for date in ("2025-03-03", "2025-03-05")
        for file in read_data_files(table.folder(day(date))).values()
    ]
    metrics_df = (
        read_phase_history(after_increment)
        .where("phase = 'fact_order'")
        .orderBy("run_name")
    )
    assert collect_rows(metrics_df, "row_count", "file_count", "total_bytes")[-1] == (
        3,
        len(files),
        sum(map(len, files)),
    )


def test_tasks_are_idempotent_and_match_single_job_output(
    spark, settings, output, full_load
):
    for task in TASK_NAMES:
        reports = [
            StagedRun(spark, settings, parse_utc("2025-03-05")).run_task(task)
            for _ in range(2)
        ]
        assert reports[0] == reports[1]
    assert read_output_snapshot(output) == read_output_snapshot(full_load[1])
    assert output.raw.names() == ["orders_20250305_000000"]


def test_state_is_saved_only_after_all_three_loads(spark, settings, output):
    run = StagedRun(
        spark, replace(settings, since="2025-03-02"), parse_utc("2025-03-05")
    )
    for task in TASK_NAMES[: TASK_NAMES.index("load_fact_order")]:
        run.run_task(task)
    with pytest.raises(TaskOrderError, match="needs load_fact_order"):
        run.run_task("save_state")
    assert output.state.read() is None
    staged_counts = {"dim_user": 3, "dim_product": 3, "fact_order": 3}
    assert run.receipt("transform") == staged_counts | {
        "rejected": {"missing_created_at": 1}
    }


def test_watermark_tracks_loaded_data_not_newly_staged_data(spark, settings, output):
    run = StagedRun(spark, settings, parse_utc("2025-03-05"))
    run.run_all()
    write_input_files(Path(settings.input_dir), DOCUMENTS + NEWER_DOCUMENTS)
    for task in ("extract_documents", "transform", "save_state"):
        run.run_task(task)
    assert output.state.date() == day("2025-03-03")


def test_load_and_raw_replay_are_independent_of_file_size(
    spark, settings, output, full_load, any_file_size, tmp_path
):
    # Simulate two malformed files: an array wrapped in an object, and JSON with a missing quote.
    Path(settings.input_dir, "wrapped_orders.json").write_text(
        json.dumps({"data": NEWER_DOCUMENTS * 3})
    )
    Path(settings.input_dir, "torn_orders.json").write_text(
        json.dumps(NEWER_DOCUMENTS * 3).replace('"o7"', '"o7', 1)
    )
    run_record = run_load(spark, settings)
    reject_counts = full_load[0].counts.rejected | {"unreadable_file": 2}
    assert run_record.counts == replace(
        full_load[0].counts, documents=10, rejected=reject_counts
    )
    assert run_record.alerts == ["40.0% of the documents were rejected"]

    replay_settings = replace(
        settings, output_dir=str(tmp_path / "rebuilt"), raw_copies=output.raw.path
    )
    assert run_load(spark, replay_settings).counts == run_record.counts
    assert (
        read_output_snapshot(output)
        == read_output_snapshot(OutputFolder(spark, replay_settings.output_dir))
        == read_output_snapshot(full_load[1])
    )
    files = sorted(Path(settings.input_dir).glob("*.json"))
    digests = [hashlib.sha256(file.read_bytes()).hexdigest() for file in files]
    summary_df = summarize_order_files(
        read_inputs(spark, replay_settings).delivery
    ).orderBy("file_id")
    assert collect_rows(summary_df, "content_sha256", "documents", "kept") == list(
        zip(digests, (8, None, None), (4, 0, 0))
    )


def test_run_history_accounts_for_every_document(after_increment):
    columns = (
        "run_no",
        "state_date",
        "documents",
        "skipped",
        "rejected",
        "superseded",
        "kept",
        "reject_alert",
    )
    assert sorted(collect_rows(read_run_history(after_increment), *columns)) == [
        (1, day("2025-03-03"), 8, 0, 2, 2, 4, True),
        (2, day("2025-03-05"), 11, 6, 1, 0, 4, False),
    ]


def test_document_without_id_is_rejected_even_before_since_date(spark, settings):
    write_input_files(
        Path(settings.input_dir), [make_order(None), make_order(items=[])]
    )
    counts = run_load(spark, replace(settings, since="2025-03-02")).counts
    assert (counts.before_since, counts.rejected) == (1, {"missing_id": 1})


def test_rejects_are_classified_against_loaded_orders(spark, settings, output):
    assert classify_rejects(output).isEmpty() and read_run_history(output).isEmpty()
    timestamps = [None, "2025-03-03", "2025-03-02"]
    invalid_orders = [
        make_order(""),
        make_order("o2", items=[]),
        *[make_order("o1", created_at, items=[]) for created_at in timestamps],
    ]
    write_input_files(
        Path(settings.input_dir), [*invalid_orders, make_order("o1", "2025-03-02")]
    )
    run_load(spark, settings)
    outcomes = [
        outcome
        for _, outcome in sorted(
            collect_rows(classify_rejects(output), "doc_no", "outcome")
        )
    ]
    assert outcomes == ["unidentified", "missing", "undated", "outdated", "covered"]


def test_repair_rewrites_only_drifted_partitions(spark, settings, output):
    run_load(spark, settings)
    table = output.curated.fact_order
    partition_before = read_data_files(table.folder(day("2025-03-02")))
    missed_orders = [
        make_order("late", "2025-03-01", user_id="cy"),
        make_order("o3", "2025-03-06"),
    ]
    write_input_files(Path(settings.input_dir), DOCUMENTS + missed_orders)
    drift_df = repair_dates(read_inputs(spark, settings), output).orderBy("order_date")
    assert collect_rows(
        drift_df, "missing_rows", "surplus_rows", "action", "rows_after"
    ) == [
        (1, 0, "replaced", 2),
        (0, 0, "kept", 2),
        (0, 1, "removed", 0),
        (1, 0, "added", 1),
    ]
    assert read_data_files(table.folder(day("2025-03-02"))) == partition_before
    assert ("cy",) in collect_rows(output.curated.dim_user.read(), "user_id")
    assert set(
        collect_rows(repair_dates(read_inputs(spark, settings), output), "action")
    ) == {("kept",)}


def test_single_file_mart_is_migrated_unless_a_dimension_is_missing(
    spark, settings, output, full_load, after_increment
):
    def write_pandas_parquet(df, relative_path):
        """Write Parquet with pandas' default dtypes: floats, 64-bit integers and nanosecond timestamps."""
        pandas_dtypes = {
            "decimal(12,2)": "float64",
            "int": "int64",
            "timestamp": "datetime64[ns, UTC]",
        }
        pandas_df = pd.DataFrame(collect_rows(df), columns=df.columns)
        Path(output.curated.path, relative_path).parent.mkdir(
            parents=True, exist_ok=True
        )
        pandas_df.astype(
            {
                column: pandas_dtypes.get(spark_type, object)
                for column, spark_type in df.dtypes
            }
        ).to_parquet(Path(output.curated.path, relative_path))

    star = full_load[1].curated.read()
    incremental_settings = replace(settings, last_processed=True)
    for date in full_load[0].counts.dates:
        write_pandas_parquet(
            star.fact_order.where(f"order_date = '{date}'"),
            f"fact_order/order_date={date}/data.parquet",
        )
    output.state.advance(full_load[1].state.read())
    write_pandas_parquet(star.dim_user, "dim_user.parquet")
    write_input_files(Path(settings.input_dir), DOCUMENTS + NEWER_DOCUMENTS)
    with pytest.raises(IncompleteMartError, match="no dim_product"):
        run_load(spark, incremental_settings)
    assert not output.raw.names() and not output.curated.dim_user.exists()

    write_pandas_parquet(star.dim_product, "dim_product.parquet")
    write_pandas_parquet(star.fact_order, "fact_order.parquet")
    run_load(spark, incremental_settings)
    assert read_output_snapshot(output) == read_output_snapshot(after_increment)


def test_batch_is_cached_once_and_accounts_for_every_document(spark, capsys):
    documents = [
        make_order("early", "2025-02-01"),
        make_order("o1", "2025-03-01"),
        make_order("o1", "2025-03-02"),
        make_order(items=[]),
    ]
    feed_df = make_feed_df(spark, *documents)
    with open_batch(OrderSource(feed_df.union(feed_df)), day("2025-03-01")) as batch:
        assert (
            len(
                set(
                    re.findall(
                        r"InMemoryRelation \[.*?\]",
                        get_physical_plan(batch.purchases, capsys),
                    )
                )
            )
            == 1
        )
        assert batch.counts == BatchCounts(
            8, 2, {"no_items": 2}, 3, 1, 1, 0, [day("2025-03-02")]
        )
        assert collect_rows(batch.purchases, "doc_seq") == [(3,)]
        assert (
            collect_rows(batch.rejects, "doc_seq", "payload")
            == [(4, json.dumps(documents[3]))] * 2
        )
