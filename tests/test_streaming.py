"""Tests that streaming results match batch results regardless of micro-batching, arrival order or restarts."""

from __future__ import annotations

import json
import random
from contextlib import contextmanager
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, md5, median, unix_micros

from starcart.definitions import load_sql_definition
from starcart.model import DIM_PRODUCT, DIM_USER, StarSchema
from starcart.quality.constraints import orphan_keys, primary_key_violations
from starcart.sinks.ledger import VersionLedger
from starcart.sinks.output import OutputFolder
from starcart.sinks.tables import PART_BYTES_SETTING, StoredTable, UnpartitionedTable
from starcart.sources.tables import SCHEMAS, read_table
from starcart.star.history import PRODUCT_HISTORY, USER_HISTORY
from starcart.streaming.history import apply_extracts, maintain_history
from starcart.streaming.reject_alerts import read_reject_rates, watch_reject_rate
from starcart.streaming.runner import BatchLog
from starcart.streaming.star_load import load_feed_stream
from starcart.workspace import session_settings
from tests.support import (
    assert_results_equal,
    row_multiset,
    read_data_files,
    day,
    make_fact_df,
    make_df,
    make_fact_row,
    make_order,
    collect_rows,
    run_sql,
    parse_utc,
)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "output"))


def write_input_batch(input_dir, rows):
    lines = [json.dumps(row, default=lambda ts: ts.isoformat()) for row in rows]
    (input_dir / f"{len(list(input_dir.iterdir()))}.json").write_text("\n".join(lines))


def split_table_in_three(data_dir, table_name):
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    random.Random(1).shuffle(rows)
    return rows[0::3], rows[1::3], rows[2::3]


def make_feed_record(doc_seq, document):
    return {
        "doc_seq": doc_seq,
        "fetched_at": parse_utc("2025-03-05"),
        "payload": json.dumps(document),
    }


@contextmanager
def stop_after(target, method_name):
    """Fail the current micro-batch immediately after the patched method returns."""
    original_method = getattr(target, method_name)

    def call_then_fail(*args, **kwargs):
        original_method(*args, **kwargs)
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(target, method_name, call_then_fail)
        yield


def run_with_restart(run_job, input_dir, batches, failure_context):
    write_input_batch(input_dir, batches[0])
    run_job()
    write_input_batch(input_dir, batches[1])
    with failure_context:
        run_job()
    write_input_batch(input_dir, batches[2])
    return run_job()


def make_star_job(spark, data_dir, input_dir, output):
    dimension_sources = read_table(spark, data_dir, "user_accounts"), read_table(
        spark, data_dir, "product_catalog"
    )
    return lambda: load_feed_stream(
        spark, str(input_dir), *dimension_sources, output.path, files_per_batch=1
    )


def test_newer_version_removes_rows_from_old_partition_and_stale_version_is_ignored(
    spark, empty_shop, inbox, output
):
    run_job = make_star_job(spark, empty_shop, inbox, output)
    table = output.curated.fact_order
    write_input_batch(
        inbox,
        [
            make_feed_record(1, make_order("moved", "2025-03-01")),
            make_feed_record(2, make_order("emptied", "2025-03-02")),
        ],
    )
    run_job()
    write_input_batch(
        inbox,
        [
            make_feed_record(3, make_order("moved", "2025-03-03")),
            make_feed_record(4, make_order("emptied", "2025-03-04", items=[{}])),
        ],
    )
    run_job()
    assert collect_rows(table.read(), "order_id", "order_date") == [
        ("moved", day("2025-03-03"))
    ]

    original_files = read_data_files(output.curated.path)
    stale_order = make_order(
        "emptied", "2025-03-03", user_id="bob", items=[{"sku": "lamp"}]
    )
    write_input_batch(
        inbox,
        [
            make_feed_record(5, make_order("moved", "2025-03-03", amount=99)),
            make_feed_record(6, stale_order),
        ],
    )
    run_job()
    run_job()
    assert read_data_files(output.curated.path) == original_files


def test_raw_batch_snapshot_is_complete_and_compressed(
    spark, empty_shop, inbox, output
):
    feed_records = [make_feed_record(i, make_order(f"o{i}")) for i in range(500)]
    write_input_batch(inbox, feed_records)
    make_star_job(spark, empty_shop, inbox, output)()
    raw_df = output.raw.read(SCHEMAS["order_feed"]).drop("snapshot")
    assert sorted(collect_rows(raw_df)) == [
        tuple(record.values()) for record in feed_records
    ]
    assert (
        sum(map(len, read_data_files(output.raw.path).values()))
        < (inbox / "0.json").stat().st_size / 4
    )


def test_stream_upserts_into_batch_loaded_facts(spark, empty_shop, inbox, output):
    existing_rows = [
        make_fact_row("amended", at="2025-03-01"),
        make_fact_row("amended", at="2025-03-02"),
        make_fact_row("tied", at="2025-03-02"),
    ]
    output.curated.fact_order.overwrite(make_fact_df(spark, *existing_rows))
    write_input_batch(
        inbox,
        [
            make_feed_record(-5, make_order("amended", "2025-03-03")),
            make_feed_record(-4, make_order("tied", "2025-03-02")),
        ],
    )
    make_star_job(spark, empty_shop, inbox, output)()
    assert sorted(
        collect_rows(
            output.curated.fact_order.read(), "order_id", "order_date", "amount"
        )
    ) == [
        ("amended", day("2025-03-03"), 21),
        ("tied", day("2025-03-02"), 10),
    ]


def test_streaming_reject_rates_match_batch_result(
    spark, awkward_shop, inbox, output, caplog
):
    batches = split_table_in_three(awkward_shop, "order_feed")
    run_job = partial(watch_reject_rate, spark, str(inbox), output.path)
    run_with_restart(run_job, inbox, batches, stop_after(BatchLog, "write"))
    expected = run_sql(
        awkward_shop, load_sql_definition("streaming/sliding_reject_rates")
    )
    assert_results_equal(read_reject_rates(spark, output.path), expected)
    assert "over 10% rejects" in caplog.text


@pytest.mark.parametrize(
    ("history", "subject"), [(USER_HISTORY, "user"), (PRODUCT_HISTORY, "product")]
)
def test_streaming_history_matches_batch_result(
    spark, awkward_shop, inbox, output, hot_keys_everywhere, history, subject
):
    table = run_with_restart(
        lambda: maintain_history(spark, history, str(inbox), output.path),
        inbox,
        split_table_in_three(awkward_shop, f"{subject}_extracts"),
        stop_after(UnpartitionedTable, "_commit"),
    )
    assert_results_equal(
        table.read(),
        run_sql(awkward_shop, load_sql_definition(f"star/{subject}_history")),
    )


def test_stream_extends_batch_built_history(spark, awkward_shop, output):
    extracts_df = read_table(spark, awkward_shop, "user_extracts")
    table = UnpartitionedTable(spark, output.path, USER_HISTORY.spec)
    is_after_median = (
        unix_micros("extracted_at")
        > extracts_df.agg(median(unix_micros("extracted_at"))).first()[0]
    )
    table.overwrite(USER_HISTORY.build(extracts_df.filter(~is_after_median)))
    apply_extracts(USER_HISTORY, output.path, extracts_df.filter(is_after_median), 0)
    assert row_multiset(table.read()) == row_multiset(USER_HISTORY.build(extracts_df))


def test_newer_version_removes_unreferenced_dimension_rows_and_updates_first_order_date(
    spark, empty_shop, inbox, output
):
    old_versions = [
        make_order("o1", "2025-03-01"),
        make_order("o2", "2025-03-01", user_id="bob", items=[{"sku": "lamp"}]),
    ]
    new_versions = [make_order("o1", "2025-03-05"), make_order("o2", "2025-03-06")]
    for start_seq, documents in ((1, old_versions), (3, new_versions)):
        write_input_batch(
            inbox,
            [
                make_feed_record(*seq_and_doc)
                for seq_and_doc in enumerate(documents, start=start_seq)
            ],
        )
        make_star_job(spark, empty_shop, inbox, output)()
    assert collect_rows(
        output.curated.dim_user.read(), "user_id", "first_order_date"
    ) == [("ann", parse_utc("2025-03-05"))]
    assert collect_rows(output.curated.dim_product.read(), "sku") == [("kettle",)]


@pytest.fixture
def small_parts(spark):
    with session_settings(spark, {PART_BYTES_SETTING: 100_000}):
        yield


@contextmanager
def at_a_small_cost(monkeypatch, *table_paths):
    """Assert that the enclosed block scans or modifies at most half of each table's partitions."""
    original_files = {path: read_data_files(path) for path in table_paths}
    scanned_partitions = set()
    original_scan = StoredTable._scan

    def record_scan(table, path, partitions):
        scanned_partitions.update((path, partition) for partition in partitions)
        return original_scan(table, path, partitions)

    monkeypatch.setattr(StoredTable, "_scan", record_scan)
    yield
    for path, files in original_files.items():
        partitions = {name.split("/")[0] for name in files}
        modified_partitions = {
            name.split("/")[0]
            for name, _ in files.items() - read_data_files(path).items()
        }
        accessed_partitions = modified_partitions | {
            partition
            for scanned_path, partition in scanned_partitions
            if scanned_path == path
        }
        assert (
            accessed_partitions < partitions
            and len(accessed_partitions) <= len(partitions) / 2
        )


def test_small_batch_accesses_few_partitions_of_large_star_schema(
    spark, empty_shop, inbox, output, small_parts, monkeypatch
):
    key_columns = dict.fromkeys(
        ("order_id", "user_id", "sku"), md5(col("id").cast("string"))
    )
    facts_df = (
        make_fact_df(spark, make_fact_row())
        .crossJoin(spark.range(40_000))
        .withColumns(key_columns)
    )
    users_df = facts_df.selectExpr(
        "user_id", "created_at AS first_order_date"
    ).unionByName(DIM_USER.empty(spark), True)
    output.curated.write(
        StarSchema(
            users_df,
            facts_df.select("sku").unionByName(DIM_PRODUCT.empty(spark), True),
            facts_df,
        )
    )
    run_job = make_star_job(spark, empty_shop, inbox, output)
    write_input_batch(inbox, [make_feed_record(1, make_order("o1", "2025-03-02"))])
    run_job()

    original_files = read_data_files(
        output.curated.fact_order.folder(day("2025-03-01"))
    )
    write_input_batch(
        inbox, [make_feed_record(2, make_order("o1", "2025-03-03", user_id="bob"))]
    )
    tables = (
        output.curated.dim_user,
        output.curated.dim_product,
        VersionLedger(output.curated).table,
    )
    with at_a_small_cost(monkeypatch, *[table.path for table in tables]):
        run_job()
    assert (
        read_data_files(output.curated.fact_order.folder(day("2025-03-01")))
        == original_files
    )
    assert [df.count() for df in output.curated.read()] == [40_001] * 3


def test_small_batch_accesses_few_partitions_of_large_history_table(
    spark, output, small_parts, monkeypatch
):
    def make_extracts_df(row_count, country, extracted_at):
        template_df = make_df(
            spark,
            [(None, None, None, country, parse_utc(extracted_at))],
            SCHEMAS["user_extracts"],
        )
        return template_df.crossJoin(spark.range(row_count)).withColumn(
            "user_id", md5(col("id").cast("string"))
        )

    apply_extracts(
        USER_HISTORY, output.path, make_extracts_df(40_000, "DE", "2025-03-02"), 0
    )
    with at_a_small_cost(
        monkeypatch,
        f"{output.path}/dim_user_history",
        f"{output.path}/dim_user_observed",
    ):
        apply_extracts(
            USER_HISTORY, output.path, make_extracts_df(3, "FR", "2025-03-01"), 1
        )
    assert spark.read.parquet(f"{output.path}/dim_user_history").count() == 40_003
