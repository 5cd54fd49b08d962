"""Tests for file and database sources. The malformed files used here are synthetic."""

from __future__ import annotations

import csv
import io
import json
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import to_json

from starcart.definitions import load_sql_definition
from starcart.functions.json_values import as_integer
from starcart.sources import array_parts, queries
from starcart.sources.array_parts import read_array_blocks
from starcart.sources.order_feed import read_feed_files
from starcart.sources.order_files import (
    audit_files,
    parse_file_documents,
    list_documents,
)
from starcart.sources.schema_drift import align_batches
from starcart.sources.tables import SCHEMAS, read_table
from starcart.sources.whole_files import UnreadableFilesError, read_whole_files
from tests.support import (
    assert_results_equal,
    row_multiset,
    make_feed_df,
    make_df,
    make_order,
    collect_rows,
    run_sql,
    parse_utc,
)


def parse_with_csv_module(file_id, content, fields):
    text = (content or "").removeprefix("\N{BYTE ORDER MARK}")
    header, *records = [
        record for record in csv.reader(io.StringIO(text, newline="")) if record
    ] or [[]]
    if any(len(record) > len(header) for record in records):
        return []
    return [
        (file_id, *[dict(zip(header, record)).get(name) or None for name in fields])
        for record in records
    ]


@pytest.fixture
def order_folder(tmp_path):
    valid_json = json.dumps([make_order("o1"), 7, make_order("o2")], indent=2)
    directory = tmp_path / "purchases of today"
    directory.mkdir()
    for name, content in {
        "a 1%": valid_json,
        "b": valid_json,
        "c": valid_json[:-1],
        "d é": "",
        "e": "[]",
        "f": '{"error": 1}',
    }.items():
        (directory / f"{name}.json").write_text(content)
    return str(directory)


def test_audit_reports_status_and_duplicates_per_file(spark, order_folder):
    audit_rows = sorted(
        collect_rows(audit_files(read_whole_files(spark, order_folder)))
    )
    assert [(status, count) for _, status, count, *_ in audit_rows] == [
        ("ok", 3),
        ("ok", 3),
        ("malformed", None),
        ("malformed", None),
        ("empty", 0),
        ("not_array", None),
    ]
    assert [row[-1] for row in audit_rows] == [
        None,
        audit_rows[0][0],
        None,
        None,
        None,
        None,
    ]


def test_unreadable_order_files_are_logged_and_raise_in_strict_mode(
    spark, order_folder, caplog
):
    blocks_df = read_array_blocks(spark, order_folder)
    assert row_multiset(list_documents(blocks_df), "doc_no", "order_id") == {
        (1, "o1"): 2,
        (2, None): 2,
        (3, "o2"): 2,
    }
    assert "3 unreadable order file(s)" in caplog.text
    with pytest.raises(UnreadableFilesError, match="c.json"):
        list_documents(blocks_df, strict=True)


def random_adversarial_json(rng, depth=0):
    """Generate a random JSON value whose strings contain JSON delimiters and escape characters."""
    text = "".join(
        rng.choices(
            ['"', "\\", "{", "}", "[", "]", ",", "é", "},{"], k=rng.randrange(6)
        )
    )
    children = [
        random_adversarial_json(rng, depth + 1)
        for _ in range(rng.randrange(3) if depth < 3 else 0)
    ]
    members = {f"{text}{i}": child for i, child in enumerate(children)}
    return rng.choice([text, 7, None, children, members, members, members])


def test_large_files_are_split_on_array_element_boundaries(
    spark, tmp_path, any_file_size
):
    rng = random.Random(1)
    arrays = {
        f"{size}.json": [random_adversarial_json(rng) for _ in range(size)]
        for size in (0, 1, 2, 3, 40, 150)
    }
    for name, elements in arrays.items():
        (tmp_path / name).write_text(
            json.dumps(elements, indent=rng.choice([None, 1]), ensure_ascii=False)
            + "\n"
        )
    prefix = "[" + ",".join(['{"a":{}}'] * 7)
    invalid_suffixes = [
        "",
        ",",
        ",]",
        "]}",
        "]]",
        "],{}]",
        "{}]",
        ",,{}]",
        ',"{}]',
        ",{]",
        "][{}]",
    ]
    malformed_files = {
        f"broken{i}.json": prefix + suffix for i, suffix in enumerate(invalid_suffixes)
    }
    malformed_files["marked.json"] = "\N{BYTE ORDER MARK}[{}, {}]"
    for name, text in malformed_files.items():
        (tmp_path / name).write_text(text)

    blocks_df = read_array_blocks(spark, str(tmp_path))
    parsed_rows = collect_rows(
        parse_file_documents(blocks_df).withColumn("text", to_json("document")),
        "file_id",
        "doc_no",
        "text",
    )
    documents = {
        (Path(file).name, doc_no): json.loads(text)
        for file, doc_no, text in parsed_rows
        if doc_no
    }
    assert documents == {
        (name, doc_no): value
        for name, values in arrays.items()
        for doc_no, value in enumerate(values, start=1)
    }
    assert sorted(
        Path(file).name for file, doc_no, _ in parsed_rows if not doc_no
    ) == sorted(malformed_files)
    block_rows = sorted(collect_rows(blocks_df, "file_id", "block_no", "content"))
    assert (
        sum(file.endswith("150.json") for file, _, _ in block_rows) > 10
    ) == any_file_size
    for path in tmp_path.iterdir():
        assert (
            "".join(
                text for file, _, text in block_rows if Path(file).name == path.name
            )
            == path.read_text()
        )


def test_file_without_split_points_is_not_reassembled(
    spark, tmp_path, any_file_size, monkeypatch
):
    valid_json = json.dumps([make_order(f"o{i}") for i in range(30)])
    for i, text in enumerate(
        [
            f'{{"data": {valid_json}}}',
            valid_json.replace('"o3"', '"o3'),
            valid_json.replace('7"', "7", 2),
        ]
    ):
        (tmp_path / f"{i}.json").write_text(text)
    original_regroup = array_parts.regroup

    def checked_regroup(blocks_df, split_points_df):
        assert split_points_df.isEmpty()
        return original_regroup(blocks_df, split_points_df)

    monkeypatch.setattr(array_parts, "regroup", checked_regroup)
    assert (
        collect_rows(
            parse_file_documents(read_array_blocks(spark, str(tmp_path))), "doc_no"
        )
        == [(None,)] * 3
    )


def test_file_splitting_does_not_change_query_results(
    spark, awkward_shop, any_file_size
):
    for query, name in (
        (queries.read_order_files, "document_listing"),
        (queries.audit_order_files, "file_audit"),
    ):
        assert_results_equal(
            query(spark, awkward_shop),
            run_sql(awkward_shop, load_sql_definition(f"sources/{name}")),
        )


def test_files_are_discovered_recursively(spark, tmp_path):
    for name, text in {
        "files/2025/03/a.json": "[{}]",
        "files/b.json": "[{}]",
        "feed/day=1/a.json": "{}",
    }.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    assert (
        list_documents(
            read_array_blocks(spark, str(tmp_path / "files")), strict=True
        ).count()
        == 2
    )
    assert collect_rows(read_feed_files(spark, str(tmp_path / "feed"))) == [
        (None, None, None)
    ]


def test_missing_paths_fail(spark, tmp_path):
    for reader in (read_whole_files, read_feed_files):
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            reader(spark, str(tmp_path / "nothing"))


def test_malformed_feed_record_fails_read(spark, tmp_path):
    (tmp_path / "pull.json").write_text(
        '{"doc_seq": 1, "fetched_at": "2025-03-01T00:00:00Z", "payl'
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        read_feed_files(spark, str(tmp_path)).collect()


def test_feed_timestamps_support_mixed_precision_and_time_zones(spark, tmp_path):
    timestamps = [
        "2025-03-01T00:00:00",
        "2025-03-01T01:00:00.5+01:00",
        "2025-03-01T00:00:00.000001Z",
    ]
    (tmp_path / "pull.json").write_text(
        "\n".join(json.dumps({"doc_seq": 1, "fetched_at": ts}) for ts in timestamps)
    )
    parsed_timestamps = [
        ts
        for (ts,) in collect_rows(read_feed_files(spark, str(tmp_path)), "fetched_at")
    ]
    assert parsed_timestamps == [
        parse_utc("2025-03-01"),
        parse_utc("2025-03-01T00:00:00.5"),
        parse_utc("2025-03-01T00:00:00.000001"),
    ]


def test_alignment_preserves_fields_of_any_name_or_type(spark, tmp_path):
    documents = [
        {"store": 1, "Store": "A", "batch": True},
        {"store": {"id": [2]}, "a.b c": 1.5, "": "blank"},
        {},
    ]
    keys = sorted({key for document in documents for key in document} | {"never sent"})
    aligned = align_batches(make_feed_df(spark, *documents), str(tmp_path))
    json_rows = (
        aligned.table.orderBy("doc_seq")
        .select(*[to_json(aligned.field(key)) for key in keys])
        .collect()
    )
    assert [
        {key: json.loads(text) for key, text in zip(keys, row) if text}
        for row in json_rows
    ] == documents


def test_alignment_creates_one_column_per_key(spark, tmp_path):
    document = {f"key_{i}": i for i in range(300)}
    assert set(
        align_batches(make_feed_df(spark, document), str(tmp_path)).table.columns
    ) == {"doc_seq", "batch", *document}


def test_alignment_distinguishes_integers_from_floats(spark, tmp_path):
    aligned = align_batches(
        make_feed_df(spark, {"store": 16}, {"store": 16.0}).coalesce(1), str(tmp_path)
    )
    stores_df = aligned.table.select("doc_seq", as_integer(aligned.field("store")))
    assert dict(stores_df.collect()) == {1: 16, 2: None}


@pytest.fixture(scope="module")
def database_url(spark, tmp_path_factory):
    """Return the JDBC URL of an embedded, in-memory Derby database."""
    log_file = tmp_path_factory.mktemp("database") / "derby.log"
    spark.sparkContext._jvm.System.setProperty("derby.stream.error.file", str(log_file))
    return "jdbc:derby:memory:sources;create=true"


@pytest.fixture(scope="module")
def stored_users(spark, database_url):
    user_ids = ["", "a", "b'c", "d\\", "e", "f ", "zoë", "é"]
    users = [(None, "", " x ", "NA")] * 2 + [
        (user_id, "é" * 40_000, None, "😀") for user_id in user_ids
    ]
    row_numbers = [None, -5, 0, 0, 1, 2, 3, 50, 51, 10**12]
    users_df = make_df(
        spark,
        [(*user, row_no) for user, row_no in zip(users, row_numbers)],
        SCHEMAS["user_accounts"] + ", ROW_NO BIGINT",
    )
    # Spark would bind a null key as a CLOB, which Derby can neither store in a VARCHAR column nor compare.
    non_null_writer = users_df.dropna(subset="user_id").write.option(
        "createTableColumnTypes", "user_id VARCHAR(64)"
    )
    non_null_writer.jdbc(database_url, "shop.users")
    users_df.filter("user_id IS NULL").drop("user_id").write.jdbc(
        database_url, "shop.users", "append"
    )
    return Counter(users)
