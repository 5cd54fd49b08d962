"""Read landed source and mart tables, each stored in the data directory as a NAME.parquet file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcart.model import STAR_TABLES, StarSchema
from starcart.workspace import repartition_for_parallelism

USER_FIELDS = ("user_id", "email", "created_at", "country")
PRODUCT_FIELDS = ("sku", "name", "category", "price")


def text_schema(fields: tuple[str, ...]) -> str:
    return ", ".join(f"{name} STRING" for name in fields)


SCHEMAS = {
    "order_feed": "doc_seq BIGINT, fetched_at TIMESTAMP, payload STRING",
    "order_files": "file_id BIGINT, saved_at TIMESTAMP, content STRING",
    "csv_files": "file_id BIGINT, kind STRING, content STRING",
    "user_accounts": text_schema(USER_FIELDS),
    "product_catalog": text_schema(PRODUCT_FIELDS),
    "user_extracts": f"{text_schema(USER_FIELDS)}, extracted_at TIMESTAMP",
    "product_extracts": f"{text_schema(PRODUCT_FIELDS)}, extracted_at TIMESTAMP",
    "run_state": "last_processed_date STRING, last_run STRING",
    **{f"mart_{spec.name}": spec.schema for spec in STAR_TABLES},
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema in `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the mart's fact table."""
    return read_table(spark, data_dir, "mart_fact_order")


def read_mart(spark: SparkSession, data_dir: str) -> StarSchema:
    """Read the mart's three tables."""
    return StarSchema(
        *[read_table(spark, data_dir, f"mart_{spec.name}") for spec in STAR_TABLES]
    )


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw text table and repartition by its unique first column, as compressed text yields few input splits."""
    df = read_table(spark, data_dir, name)
    return repartition_for_parallelism(df, df.columns[0])
