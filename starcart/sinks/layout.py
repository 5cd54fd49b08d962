"""Star schema tables bucketed by distribution key and sorted by sort key, so fact-to-user joins need no shuffle."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, regexp_extract

from starcart.model import DIM_USER, FACT_ORDER, STAR_TABLES, StarSchema, TableSpec
from starcart.workspace import run_concurrently

# Spark appends the bucket ID to bucketed file names, e.g. part-00000-<id>_00007.c000.parquet.
_BUCKET_IN_FILE_NAME = r"_([0-9]+)\.[^_]*$"

BUCKET_BYTES = 128 * 1024 * 1024


def bucket_count(fact_bytes: int, bucket_bytes: int = BUCKET_BYTES) -> int:
    """Return the smallest power of two (at least 2) that keeps the average fact bucket small enough for one task.

    This does not fix skew: a user's rows share a bucket, so a bucketed join sends a shared account's lines to one task.
    """
    return 1 << max(fact_bytes // bucket_bytes, 1).bit_length()


class BucketedStar:
    """Three bucketed catalog tables in `database`, with their files under `location`."""

    def __init__(self, spark: SparkSession, database: str, location: str) -> None:
        self.spark = spark
        self.database = database
        self.location = location

    def write(self, star: StarSchema, buckets: int) -> None:
        """Overwrite the tables. See `bucket_count` for choosing the number of `buckets`."""
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
            {"name": self.database, "location": self.location},
        )
        run_concurrently(
            self.spark,
            *[
                partial(self._write, spec, df, buckets)
                for spec, df in star.with_specs()
            ],
        )

    def read(self) -> StarSchema:
        """Read the tables through the catalog so that Spark can use their bucketing metadata."""
        return StarSchema(
            *[self.spark.table(f"{self.database}.{spec.name}") for spec in STAR_TABLES]
        )

    def placement(self) -> DataFrame:
        """Return the line count, date range, bucket and co-located dimension row count for each user in the facts.

        Reads the files directly, bypassing the catalog, so a skewed bucket is still scanned by multiple tasks.
        """
        line_stats_df = (
            self._files(FACT_ORDER)
            .groupBy("user_id", "bucket")
            .agg(
                count("*").alias("line_count"),
                F.min("order_date").alias("first_date"),
                F.max("order_date").alias("last_date"),
            )
        )
        dim_counts_df = (
            self._files(DIM_USER)
            .groupBy("user_id", "bucket")
            .agg(count("*").alias("dim_rows"))
        )
        placement_df = line_stats_df.join(
            dim_counts_df, ["user_id", "bucket"], "left"
        ).fillna({"dim_rows": 0})
        return placement_df.select(
            "user_id", "line_count", "first_date", "last_date", "dim_rows", "bucket"
        )

    def _write(self, spec: TableSpec, df: DataFrame, buckets: int) -> None:
        # Rebalance by bucket ID to limit files per bucket while letting multiple tasks write a skewed bucket.
        bucket_id = pmod(F.hash(spec.distribution_key), lit(buckets))
        balanced_df = (
            df.withColumn("_bucket", bucket_id)
            .hint("rebalance", "_bucket")
            .select(*spec.columns)
        )
        writer = (
            balanced_df.write.bucketBy(buckets, spec.distribution_key)
            .sortBy(*spec.sort_key)
            .mode("overwrite")
        )
        writer.saveAsTable(
            f"{self.database}.{spec.name}",
            format="parquet",
            path=f"{self.location}/{spec.name}",
        )

    def _files(self, spec: TableSpec) -> DataFrame:
        df = self.spark.read.schema(spec.schema).parquet(f"{self.location}/{spec.name}")
        return df.withColumn(
            "bucket",
            regexp_extract("_metadata.file_name", _BUCKET_IN_FILE_NAME, 1).cast("int"),
        )
