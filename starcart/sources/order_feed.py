"""Read the order feed: one row per fetched document, with its sequence number, fetch time and raw payload.

Feed files are JSON Lines, which Spark can split at any file size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcart.formats import JSON_OPTIONS
from starcart.operators.parsing import with_parsed_json
from starcart.sources.tables import SCHEMAS

FEED_SCHEMA = SCHEMAS["order_feed"]
FEED_ARRIVAL_COLUMNS = ("doc_seq",)


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read feed files under `path`. A missing path or malformed line fails the read; a malformed payload does not."""
    return (
        spark.read.schema(FEED_SCHEMA)
        .options(mode="FAILFAST", recursiveFileLookup=True, **JSON_OPTIONS)
        .json(path)
    )


def parse_feed_documents(feed: DataFrame) -> DataFrame:
    """Add a `document` column with the parsed payload, or null if the payload is not strictly valid JSON."""
    return with_parsed_json(feed, "payload", "document")
