"""Output folder layout for the load jobs.

raw/snapshot=NAME/        unmodified input of each run
rejects/snapshot=NAME/    rejected documents and files, with the rejection reason
curated/                  dim_user, dim_product and fact_order/order_date=YYYY-MM-DD
runs/NAME.json            counts, timings and alerts for each run, or its error
staging/                  intermediate data passed between scheduler tasks
.etl_state.json           the high-water mark
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from starcart.filesystem import FileSystem
from starcart.sinks.curated import CuratedFolder
from starcart.sinks.snapshots import SnapshotFolder, snapshot_name
from starcart.sinks.state import StateFile


class OutputFolder:
    """Handles to the datasets and state in an output folder. Instantiation writes nothing."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.raw = SnapshotFolder(spark, f"{path}/raw")
        self.rejects = SnapshotFolder(spark, f"{path}/rejects")
        self.curated = CuratedFolder(spark, f"{path}/curated")
        self.runs_path = f"{path}/runs"
        self.state = StateFile(spark, f"{path}/.etl_state.json")

    def free_run_name(self, run_time: dt.datetime) -> str:
        """Return an unused snapshot name for `run_time`, advancing by one second on each collision."""
        fs = FileSystem(self.spark)
        while self.raw.has(name := snapshot_name(run_time)) or fs.exists(
            f"{self.runs_path}/{name}.json"
        ):
            run_time += dt.timedelta(seconds=1)
        return name
