"""Read formats that are validated per file as one (`file_id`, `content`) row per file."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_distinct, lit, min_by, replace

log = logging.getLogger(__name__)

WHOLE_BYTES_SETTING = "spark.starcart.files.maxWholeBytes"
DEFAULT_WHOLE_BYTES = 16 * 1024 * 1024


class UnreadableFilesError(ValueError):
    """Raised when a strict read encounters unreadable files."""


def max_whole_bytes(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a file that is read by a single task."""
    return int(spark.conf.get(WHOLE_BYTES_SETTING, str(DEFAULT_WHOLE_BYTES)))


def file_id(uri_column: str = "_metadata.file_path") -> Column:
    """Return a normalized file URI as `file_id`, since listings and scans differ in the slashes of local URIs."""
    return replace(col(uri_column), lit("file:///"), lit("file:/")).alias("file_id")


def read_whole_files(
    spark: SparkSession,
    paths: str | list[str],
    max_bytes: int | None = None,
    include_empty: bool = True,
) -> DataFrame:
    """Read one row per file under `paths`. Each path may be a file or a directory, which is read recursively.

    Files larger than `max_bytes`, if set, are not opened; the caller must read them separately.
    """
    scan_df = spark.read.text(paths, wholetext=True, recursiveFileLookup=True)
    filtered_df = (
        scan_df
        if max_bytes is None
        else scan_df.filter(col("_metadata.file_size") <= max_bytes)
    )
    files = filtered_df.select(file_id(), col("value").alias("content"))
    if not include_empty:
        return files

    # Spark scans skip zero-byte files, but empty input files still have to be reported.
    non_empty_files = spark.read.load(
        paths, format="binaryFile", recursiveFileLookup=True
    ).select(file_id())
    return files.unionByName(
        _list_input_files(scan_df)
        .join(non_empty_files, "file_id", "left_anti")
        .withColumn("content", lit(""))
    )


def _list_input_files(scan_df: DataFrame) -> DataFrame:
    """Return the `file_id` of each input file of a scan, without transferring the paths out of the JVM."""
    spark = scan_df.sparkSession
    jvm = scan_df.sparkSession._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    paths_dataset = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_dataset.toDF(), spark).select(file_id("value"))


def report_unreadable(
    files: DataFrame, kind: str, strict: bool, error_reason: Column | None = None
) -> int:
    """Count the given unreadable files. If there are any, log a warning, or raise if `strict` is set."""
    reasons = [] if error_reason is None else [min_by(error_reason, "file_id")]
    example = concat_ws(": ", F.min("file_id").cast("string"), *reasons)
    count, first_file = files.agg(count_distinct("file_id"), example).first()
    message = f"{count} unreadable {kind} file(s), the first being {first_file}"
    if count and strict:
        raise UnreadableFilesError(message)
    if count:
        log.warning("Set aside %s", message)
    return count
