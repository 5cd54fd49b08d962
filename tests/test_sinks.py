"""Tests for table sinks: overwrite and upsert semantics, file layout, and recovery from interrupted writes."""

from __future__ import annotations

from collections import Counter
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, pmod

from starcart.model import DIM_PRODUCT, DIM_USER, FACT_ORDER, StarSchema
from starcart.reports.charts import export_charts
from starcart.sinks import tables
from starcart.sinks.compaction import compact
from starcart.sinks.inventory import inspect_output
from starcart.sinks.layout import BucketedStar, bucket_count
from starcart.sinks.ledger import VersionLedger
from starcart.sinks.output import OutputFolder
from starcart.sinks.state import RunState, state_from_table
from starcart.sinks.warehouse import ReconciliationError, Warehouse
from starcart.sources.tables import SCHEMAS, read_facts, read_mart, read_table
from starcart.star.history import PRODUCT_HISTORY
from starcart.workspace import checkpoint, session_settings, unique_name
from tests.support import (
    row_multiset,
    read_data_files,
    day,
    make_fact_df,
    with_failing_column,
    make_df,
    make_fact_row,
    get_physical_plan,
    collect_rows,
    parse_utc,
)

FIRST = "2025-03-01"
SECOND = "2025-03-02"
THIRD = "2025-03-03"


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "output"))


@contextmanager
def stop_while_replacing(table, directory):
    """Interrupt the next write to `table` after the old files are deleted but before the new ones are written."""

    def delete_files_and_fail(*_):
        for file in Path(directory).glob("part-*"):
            file.unlink()
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table, "_write", delete_files_and_fail)
        yield


def products(spark, *names):
    return make_df(
        spark,
        [(name.lower(), name, "Kitchen", Decimal(1)) for name in names],
        DIM_PRODUCT.schema,
    )


def test_overwrite_replaces_only_incoming_partitions(spark, output):
    table = output.curated.fact_order
    table.overwrite(
        make_fact_df(
            spark, make_fact_row("kept", at=FIRST), make_fact_row("old", at=SECOND)
        )
    )
    original_files = read_data_files(f"{table.path}/order_date={FIRST}")
    table.overwrite(
        make_fact_df(
            spark, make_fact_row("new", at=SECOND), make_fact_row("added", at=THIRD)
        )
    )
    assert sorted(collect_rows(table.read(), "order_id")) == [
        ("added",),
        ("kept",),
        ("new",),
    ]
    assert read_data_files(f"{table.path}/order_date={FIRST}") == original_files


def test_read_range_prunes_partitions(spark, output):
    table = output.curated.fact_order
    table.overwrite(
        make_fact_df(
            spark,
            make_fact_row(at=FIRST),
            make_fact_row(at=THIRD),
            make_fact_row(at="0001-01-01"),
            make_fact_row(at="9999-12-31"),
        )
    )
    assert [
        Path(file).parent.name
        for file in table.read_range(day(SECOND), day(THIRD)).inputFiles()
    ] == [f"order_date={THIRD}"]
    assert table.read_range(day(SECOND), day(SECOND)).isEmpty()
    assert row_multiset(
        table.read_range(day("0001-01-01"), day("9999-12-31"))
    ) == row_multiset(table.read())


@pytest.mark.parametrize("upsert", [False, True])
def test_failed_upsert_or_overwrite_preserves_existing_dimension(spark, output, upsert):
    output.curated.dim_product.overwrite(products(spark, "Mug"))
    with pytest.raises(Exception, match="source went away"):
        output.curated.store(
            DIM_PRODUCT,
            with_failing_column(products(spark, "Cup"), "name"),
            is_empty=False,
            upsert=upsert,
        )
    assert row_multiset(
        spark.read.parquet(output.curated.dim_product.path)
    ) == row_multiset(products(spark, "Mug"))


@pytest.mark.parametrize("writes_before_the_kill", [0, 1])
def test_restart_cleans_up_partial_writes(
    spark, output, monkeypatch, writes_before_the_kill
):
    table = output.curated.fact_order
    new_df = make_fact_df(
        spark, make_fact_row("new", at=FIRST), make_fact_row("new", at=SECOND)
    )
    table.overwrite(make_fact_df(spark, make_fact_row("old", at=FIRST)))

    def fail_mid_write(df, directory, partition_column):
        # Simulate the temporary files left by a killed process.
        Path(directory, "_temporary/0/attempt").mkdir(parents=True)
        Path(directory, "_temporary/0/attempt/part-half.parquet").write_text("PAR1")
        raise InterruptedError

    writers = iter([tables._overwrite] * writes_before_the_kill + [fail_mid_write])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables, "_overwrite", lambda *args: next(writers)(*args))
        table.overwrite(new_df)
    assert row_multiset(table.read(), "order_id") == (
        {("new",): 2} if writes_before_the_kill else {("old",): 1}
    )
    table.overwrite(new_df)
    assert (
        row_multiset(table.read()) == row_multiset(new_df)
        and len(read_data_files(table.path)) == 2
    )
    assert not [
        *Path(output.path).rglob("_temporary"),
        *Path(output.path).rglob(".spark-staging*"),
    ]


def test_repeated_appends_trigger_compaction(spark, output):
    table = output.curated.dim_product
    for _ in range(tables.MAX_ADDITIONS + 1):
        table.append(products(spark, "Mug"), lambda df: df.distinct())
    assert (
        row_multiset(table.read()) == row_multiset(products(spark, "Mug"))
        and len(read_data_files(table.path)) == 1
    )


def test_large_ledger_is_written_once_and_doubles_without_rewrite(
    spark, output, monkeypatch
):
    key_columns = dict.fromkeys(
        ("order_id", "user_id", "sku"), md5(col("id").cast("string"))
    )
    output.curated.fact_order.overwrite(
        make_fact_df(spark, make_fact_row())
        .crossJoin(spark.range(3_000))
        .withColumns(key_columns)
    )
    write_calls = []
    original_overwrite = tables._overwrite
    monkeypatch.setattr(
        tables,
        "_overwrite",
        lambda *args: write_calls.append(original_overwrite(*args)),
    )
    with session_settings(spark, {tables.PART_BYTES_SETTING: 100_000}):
        ledger = VersionLedger(output.curated)
        initial_files = read_data_files(ledger.table.path)
        ledger.record(checkpoint(ledger.table.read()))
    assert (
        len(write_calls) == 2 and len({Path(name).parent for name in initial_files}) > 1
    )
    assert (
        initial_files.items() < read_data_files(ledger.table.path).items()
        and ledger.table.read().count() == 18_000
    )


def test_upsert_interrupted_after_commit_keeps_new_dimension(spark, output):
    table = output.curated.dim_product
    table.overwrite(products(spark, "Mug"))
    with stop_while_replacing(table, table.path):
        output.curated.upsert(DIM_PRODUCT, products(spark, "Cup"))
    assert row_multiset(table.read()) == row_multiset(products(spark, "Mug", "Cup"))
    output.curated.upsert(DIM_PRODUCT, products(spark, "Pan"))
    assert row_multiset(spark.read.parquet(table.path)) == row_multiset(
        products(spark, "Mug", "Cup", "Pan")
    )


@pytest.mark.parametrize("spec", [DIM_USER, DIM_PRODUCT], ids=lambda spec: spec.name)
def test_upsert_is_idempotent(spark, output, usual_shop, awkward_shop, spec):
    table = output.curated.tables[spec.name]
    batch_df = read_table(spark, awkward_shop, f"mart_{spec.name}")
    table.overwrite(read_table(spark, usual_shop, f"mart_{spec.name}"))
    first_result = row_multiset(output.curated.upsert(spec, batch_df).drop("action"))
    output.curated.upsert(spec, batch_df)
    assert row_multiset(table.read()) == first_result


def test_remerging_extracts_leaves_history_unchanged(spark, awkward_shop, caplog):
    extracts_df = read_table(spark, awkward_shop, "product_extracts")
    history_df = checkpoint(PRODUCT_HISTORY.build(extracts_df))
    assert row_multiset(PRODUCT_HISTORY.merge(history_df, extracts_df)) == row_multiset(
        history_df
    )
    assert "predate the current version" in caplog.text


def test_update_can_empty_a_partition(spark, output):
    table = output.curated.fact_order
    table.overwrite(
        make_fact_df(
            spark,
            make_fact_row("gone", at=FIRST),
            make_fact_row("kept", at=SECOND),
            make_fact_row("gone", at=THIRD),
        )
    )
    table.update([day(FIRST), day(SECOND)], lambda df: df.filter("order_id <> 'gone'"))
    assert sorted(collect_rows(table.read(), "order_date", "order_id")) == [
        (day(SECOND), "kept"),
        (day(THIRD), "gone"),
    ]


def test_compaction_preserves_rows_in_one_sorted_file_per_small_partition(
    spark, output, awkward_shop
):
    table = output.curated.fact_order
    facts_df = read_facts(spark, awkward_shop)
    table.append(facts_df)
    table.append(facts_df)
    assert set(collect_rows(compact(table), "files_before", "files_after")) == {(2, 1)}
    assert row_multiset(table.read()) == row_multiset(facts_df.union(facts_df))
    for file in Path(table.path).rglob("part-*"):
        order_ids = pq.ParquetFile(file).read()["order_id"].to_pylist()
        assert order_ids == sorted(order_ids)


def test_compaction_splits_large_partition_and_leaves_others_unchanged(spark, output):
    table = output.curated.fact_order
    for batch_id in range(6):
        table.append(
            make_fact_df(
                spark,
                make_fact_row(at=FIRST),
                *[make_fact_row("huge", f"{batch_id}-{i}", SECOND) for i in range(50)],
            )
        )
    original_files = read_data_files(f"{table.path}/order_date={FIRST}")
    partition_bytes = sum(
        map(len, read_data_files(f"{table.path}/order_date={SECOND}").values())
    )
    [(_, files_before, files_after)] = collect_rows(
        compact(table, [day(SECOND)], target_bytes=partition_bytes // 3)
    )
    assert files_before == 6 and 1 < files_after <= 4
    assert read_data_files(f"{table.path}/order_date={FIRST}") == original_files


def test_interrupted_compaction_loses_no_rows(spark, output):
    table = output.curated.fact_order
    facts_df = make_fact_df(
        spark,
        make_fact_row(at=FIRST),
        make_fact_row(at=FIRST),
        make_fact_row(at=SECOND),
    )
    table.append(facts_df)
    with stop_while_replacing(table, f"{table.path}/order_date={FIRST}"):
        compact(table, [day(FIRST)])
    assert row_multiset(table.read()) == row_multiset(facts_df)
    assert table.read_range(day(FIRST), day(FIRST)).count() == 2
    compact(table)
    assert row_multiset(
        spark.read.parquet(table.path), *FACT_ORDER.columns
    ) == row_multiset(facts_df)


def test_raw_snapshots_are_exact_and_immutable(spark, output, awkward_shop):
    feed_df = read_table(spark, awkward_shop, "order_feed")
    first_run_name = output.free_run_name(parse_utc("2025-04-01"))
    output.raw.add(first_run_name, feed_df)
    output.raw.add(first_run_name, feed_df.limit(1))
    output.raw.add(output.free_run_name(parse_utc("2025-04-01")), feed_df)
    assert output.raw.names() == ["orders_20250401_000000", "orders_20250401_000001"]
    assert row_multiset(
        output.raw.read(SCHEMAS["order_feed"]).drop("snapshot")
    ) == row_multiset(feed_df.union(feed_df))


def test_last_processed_date_never_decreases(output):
    output.state.advance(RunState(day(SECOND), "earlier run"))
    output.state.advance(RunState(day(FIRST), "later run"))
    assert output.state.read() == RunState(day(SECOND), "later run")


# Synthetic examples of corrupt state files.
@pytest.mark.parametrize(
    "text",
    [
        "",
        "{",
        "[]",
        "{}",
        '{"last_processed_date": null}',
        '{"last_processed_date": "20250301"}',
    ],
)
def test_corrupt_state_reads_as_none(output, text):
    output.state.advance(RunState(day(FIRST), None))
    Path(output.state.path).write_text(text)
    assert output.state.read() is None


def test_state_from_table_returns_latest_valid_date(spark, awkward_shop, empty_shop):
    assert state_from_table(read_table(spark, awkward_shop, "run_state")) == RunState(
        day("2025-02-28"), None
    )
    assert state_from_table(read_table(spark, empty_shop, "run_state")) is None


def test_inventory_reports_file_counts_and_sizes(spark, output, awkward_shop):
    empty_inventory = inspect_output(output)
    assert (
        empty_inventory.tables.isEmpty()
        and empty_inventory.raw_copies.isEmpty()
        and empty_inventory.state is None
    )

    output.curated.write(read_mart(spark, awkward_shop))
    output.raw.add("first", read_table(spark, awkward_shop, "order_feed"))
    output.state.advance(RunState(day(FIRST), None))
    inventory = inspect_output(output)
    for table_name, date, _, file_count, total_bytes in collect_rows(inventory.tables):
        files = read_data_files(
            Path(output.curated.path, table_name, f"order_date={date}" if date else "")
        )
        assert (file_count, total_bytes) == (len(files), sum(map(len, files.values())))
    assert collect_rows(inventory.raw_copies, "snapshot", "row_count") == [
        ("first", 600)
    ]
    assert inventory.state.last_processed_date == day(FIRST)


def test_bucketed_tables_are_complete_sorted_and_join_without_shuffle(
    spark, tmp_path, awkward_shop, capsys
):
    mart = read_mart(spark, awkward_shop)
    bucketed_star = BucketedStar(spark, unique_name("bucketed"), str(tmp_path))
    bucketed_star.write(mart, buckets=4)
    stored_mart = bucketed_star.read()
    for (spec, source_df), stored_df in zip(mart.with_specs(), stored_mart):
        assert row_multiset(stored_df) == row_multiset(source_df)
        for file in (tmp_path / spec.name).glob("part-*"):
            file_rows = collect_rows(pq.read_table(file), *spec.sort_key)
            sort_keys = [
                [(value is not None, value) for value in row] for row in file_rows
            ]
            assert sort_keys == sorted(sort_keys)
    assert "Exchange" not in get_physical_plan(
        stored_mart.fact_order.hint("merge").join(stored_mart.dim_user, "user_id"),
        capsys,
    )
    assert (
        bucketed_star.placement()
        .filter(col("bucket") != pmod(F.hash("user_id"), lit(4)))
        .isEmpty()
    )


def test_bucket_count_scales_with_data_size():
    assert [bucket_count(size) for size in (0, 10**9, 10**14)] == [2, 8, 2**20]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, unique_name("warehouse"), str(tmp_path))


def make_star(spark, *fact_rows):
    return StarSchema(
        DIM_USER.empty(spark),
        products(spark, "Mug", "é" * 128),
        make_fact_df(spark, *fact_rows),
    )


def test_warehouse_rejects_oversized_strings_and_reloads_only_incoming_partitions(
    spark, warehouse
):
    first_load = make_star(
        spark,
        make_fact_row("kept", at=FIRST),
        make_fact_row("old", at=SECOND),
        make_fact_row("bad", at=THIRD, currency="€€€"),
    )
    assert row_multiset(warehouse.load(first_load)) == row_multiset(
        warehouse.load(first_load)
    )
    rejected_facts_df = warehouse.table("fact_order_refused")
    rejected_products_df = warehouse.table("dim_product_refused")
    assert collect_rows(rejected_facts_df, "currency", "refusal_reason") == [
        ("€€€", "currency over 8 bytes")
    ]
    assert collect_rows(rejected_products_df, "refusal_reason") == [
        ("sku over 64 bytes; name over 255 bytes",)
    ]

    warehouse.load(
        make_star(
            spark,
            make_fact_row("now bad", at=SECOND, promo_code="x" * 101),
            make_fact_row("mended", at=THIRD),
        )
    )
    assert sorted(collect_rows(warehouse.table("fact_order"), "order_id")) == [
        ("kept",),
        ("mended",),
    ]
    assert collect_rows(warehouse.table("fact_order_refused"), "order_id") == [
        ("now bad",)
    ]
    assert collect_rows(warehouse.table("dim_product"), "sku") == [("mug",)]


def test_new_catalog_discovers_existing_partitions(spark, warehouse):
    warehouse.load(make_star(spark, make_fact_row(at=FIRST)))
    reopened = Warehouse(spark, unique_name("warehouse"), warehouse.location)
    reopened.load(make_star(spark, make_fact_row(at=SECOND)))
    reopened.analyze()
    assert reopened.table("fact_order").count() == 2


def test_reconciliation_detects_mismatches(spark, warehouse):
    duplicate_row = make_fact_row(currency=None, promo_code="X")
    unique_row = make_fact_row("o2")
    warehouse.load(make_star(spark, duplicate_row, duplicate_row, unique_row))
    assert collect_rows(
        warehouse.reconcile(
            make_fact_df(spark, unique_row, duplicate_row, duplicate_row)
        ),
        "reconciled",
    ) == [(True,)]
    modified_row = make_fact_row(currency=None, promo_code=None)
    for fact_rows in (
        [duplicate_row, unique_row],
        [duplicate_row, unique_row, unique_row],
        [modified_row, modified_row, unique_row],
        [make_fact_row(at=SECOND)],
    ):
        with pytest.raises(ReconciliationError):
            warehouse.reconcile(make_fact_df(spark, *fact_rows))


def test_chart_export_requires_all_tables_and_overwrites_previous_export(
    spark, output, tmp_path
):
    output.curated.fact_order.overwrite(make_fact_df(spark, make_fact_row()))
    with pytest.raises(FileNotFoundError, match="dim_user, dim_product"):
        export_charts(spark, output.curated.path, str(tmp_path))

    output.curated.write(make_star(spark, make_fact_row(sku="mug")))
    assert (
        row_multiset(export_charts(spark, output.curated.path, str(tmp_path)), "chart")[
            ("top_products",)
        ]
        == 1
    )
    output.curated.write(make_star(spark, make_fact_row(sku="unlisted", amount=None)))
    rows_per_chart = Counter(
        chart
        for (chart,) in collect_rows(
            export_charts(spark, output.curated.path, str(tmp_path)), "chart"
        )
    )
    assert rows_per_chart == {
        "daily_revenue": 1,
        "daily_orders": 1,
        "items_histogram": 20,
        "monthly_orders": 1,
        "top_skus": 1,
    }
