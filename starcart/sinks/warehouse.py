"""Load the star schema into typed catalog tables and reconcile them against the source."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    isnull,
    lit,
    nullif,
    octet_length,
    when,
    xxhash64,
)

from starcart.filesystem import FileSystem
from starcart.functions.money import money_sum, coalesce_zero
from starcart.model import (
    DIM_PRODUCT,
    DIM_USER,
    FACT_ORDER,
    STAR_TABLES,
    StarSchema,
    TableSpec,
)
from starcart.workspace import checkpoint, run_concurrently

_DATE_COLUMN = FACT_ORDER.partition_column


class ReconciliationError(RuntimeError):
    """Raised when the rows in the warehouse do not match the source."""


class Warehouse:
    """A catalog database with the three star schema tables, each with a NAME_refused quarantine table."""

    def __init__(self, spark: SparkSession, database: str, location: str) -> None:
        self.spark = spark
        self.database = database
        self.location = location

    def table(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")

    def load(self, star: StarSchema) -> DataFrame:
        """Overwrite both dimensions and the fact partitions in `star`, raising if reconciliation fails.

        Rows that exceed a column's byte limit are quarantined with a reason, never truncated. Returns the
        reconciliation report for each date. The load is idempotent.
        """
        self.create_tables()
        source_totals, *_ = run_concurrently(
            self.spark,
            lambda: checkpoint(_source_totals(star.fact_order)),
            lambda: self._load_dimension(DIM_USER, star.dim_user),
            lambda: self._load_dimension(DIM_PRODUCT, star.dim_product),
            lambda: self._insert(FACT_ORDER, star.fact_order),
        )
        # Dynamic overwrite only replaces partitions that receive rows. Others may hold stale rows from an earlier load.
        counts = source_totals.select(
            _DATE_COLUMN, "accepted_rows", "refused_rows"
        ).collect()
        self._overwrite_with_nothing(
            FACT_ORDER.name, {day for day, accepted, _ in counts if not accepted}
        )
        self._overwrite_with_nothing(
            _quarantine_table_name(FACT_ORDER),
            {day for day, _, quarantined in counts if not quarantined},
        )
        return self._compare(source_totals)

    def reconcile(self, facts: DataFrame) -> DataFrame:
        """Compare row counts and checksums with the warehouse for each date in `facts`, raising on a mismatch."""
        return self._compare(checkpoint(_source_totals(facts)))

    def create_tables(self) -> None:
        """Create the database and tables if missing. New tables recover existing partitions at their location."""
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
            {"name": self.database, "location": self.location},
        )
        for spec in STAR_TABLES:
            varchar_types = {
                name: f"VARCHAR({limit})" for name, limit in spec.byte_limits.items()
            }
            self._create(spec.name, spec, {**spec.types, **varchar_types})
            self._create(
                _quarantine_table_name(spec),
                spec,
                {**spec.types, "refusal_reason": "STRING"},
            )

    def analyze(self) -> None:
        """Refresh the table statistics used by the optimizer. Recommended after a large load."""
        for spec in STAR_TABLES:
            self.spark.sql(
                f"ANALYZE TABLE {self.database}.{spec.name} COMPUTE STATISTICS"
            )

    def _create(self, name: str, spec: TableSpec, types: dict[str, str]) -> None:
        table = f"{self.database}.{name}"
        location = f"{self.location}/{name}"
        if self.spark.catalog.tableExists(table):
            return
        columns = ", ".join(
            f"{column} {sql_type}" for column, sql_type in types.items()
        )
        partition_clause = (
            f"PARTITIONED BY ({spec.partition_column})" if spec.partition_column else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic') {partition_clause} LOCATION :location "
            f"TBLPROPERTIES (declared_key = '{', '.join(spec.primary_key)}')",
            {"location": location},
        )
        if spec.partition_column and FileSystem(self.spark).exists(location):
            self.spark.catalog.recoverPartitions(table)

    def _load_dimension(self, spec: TableSpec, df: DataFrame) -> None:
        self._insert(spec, df)
        totals = count("*"), F.sum(_row_checksum(spec))
        if (
            df.filter(refusal_reason(spec).isNull()).agg(*totals).first()
            != self.table(spec.name).agg(*totals).first()
        ):
            raise ReconciliationError(
                f"{self.database}.{spec.name} differs from what was sent."
            )

    def _insert(self, spec: TableSpec, df: DataFrame) -> None:
        checked_df = df.withColumn("refusal_reason", refusal_reason(spec))
        within_limits = col("refusal_reason").isNull()
        for name, output_df in (
            (spec.name, checked_df.filter(within_limits)),
            (_quarantine_table_name(spec), checked_df.filter(~within_limits)),
        ):
            if spec.partition_column:
                output_df = output_df.hint("rebalance", spec.partition_column)
            sorted_df = output_df.select(
                *self.table(name).columns
            ).sortWithinPartitions(*spec.sort_key)
            sorted_df.write.insertInto(f"{self.database}.{name}", overwrite=True)

    def _overwrite_with_nothing(self, name: str, dates: set[dt.date]) -> None:
        table = f"{self.database}.{name}"
        existing_partitions = {
            partition
            for (partition,) in self.spark.sql(f"SHOW PARTITIONS {table}").collect()
        }
        empty_query = f"SELECT {', '.join('NULL' for column in self.table(name).columns if column != _DATE_COLUMN)} LIMIT 0"
        for day in dates:
            if f"{_DATE_COLUMN}={day}" in existing_partitions:
                self.spark.sql(
                    f"INSERT OVERWRITE {table} PARTITION ({_DATE_COLUMN} = '{day}') {empty_query}"
                )

    def _compare(self, source_totals: DataFrame) -> DataFrame:
        dates = [
            day.isoformat() for (day,) in source_totals.select(_DATE_COLUMN).collect()
        ]
        loaded_totals = (
            self.table(FACT_ORDER.name)
            .filter(col(_DATE_COLUMN).cast("string").isin(dates))
            .groupBy(_DATE_COLUMN)
            .agg(
                count("*").alias("loaded_rows"),
                money_sum("line_total").alias("loaded_revenue"),
                F.sum(_row_checksum(FACT_ORDER)).alias("checksum"),
            )
        )
        loaded_rows = coalesce_zero("loaded_rows")
        checksum = coalesce_zero("checksum")
        is_reconciled = (loaded_rows == col("accepted_rows")) & (
            checksum == coalesce_zero("accepted_checksum")
        )
        report = checkpoint(
            source_totals.join(loaded_totals, _DATE_COLUMN, "left").select(
                _DATE_COLUMN,
                (col("accepted_rows") + col("refused_rows")).alias("source_rows"),
                loaded_rows.alias("loaded_rows"),
                "refused_rows",
                coalesce_zero("source_revenue").alias("source_revenue"),
                coalesce_zero("loaded_revenue").alias("loaded_revenue"),
                checksum.cast("string").alias("checksum"),
                is_reconciled.alias("reconciled"),
            )
        )
        if mismatched_dates := sorted(
            str(day)
            for (day,) in report.filter(~col("reconciled"))
            .select(_DATE_COLUMN)
            .collect()
        ):
            raise ReconciliationError(
                f"{self.database}.{FACT_ORDER.name} differs on {', '.join(mismatched_dates)}."
            )
        return report


def refusal_reason(spec: TableSpec) -> Column:
    """Which limits a row exceeds, like 'currency over 8 bytes'; null if it fits."""
    violations = [
        when(octet_length(name) > limit, f"{name} over {limit} bytes")
        for name, limit in spec.byte_limits.items()
    ]
    return nullif(concat_ws("; ", *violations), lit(""))


def _quarantine_table_name(spec: TableSpec) -> str:
    return f"{spec.name}_refused"


def _row_checksum(spec: TableSpec) -> Column:
    """Hash all columns of a row. The sum of the hashes is order-independent and detects duplicates.

    xxhash64 skips nulls, so each column's null flag is hashed too.
    """
    return xxhash64(*spec.columns, *[isnull(name) for name in spec.columns]).cast(
        "DECIMAL(28,0)"
    )


def _source_totals(facts: DataFrame) -> DataFrame:
    within_limits = col("_fits")
    return (
        facts.withColumn("_fits", refusal_reason(FACT_ORDER).isNull())
        .groupBy(_DATE_COLUMN)
        .agg(
            count_if(within_limits).alias("accepted_rows"),
            count_if(~within_limits).alias("refused_rows"),
            money_sum("line_total").alias("source_revenue"),
            F.sum(when(within_limits, _row_checksum(FACT_ORDER))).alias(
                "accepted_checksum"
            ),
        )
    )
