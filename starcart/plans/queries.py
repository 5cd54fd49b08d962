"""The batch load exposed as a query over a folder of landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcart.plans.inputs import Inputs, OrderSource
from starcart.plans.load import load_inputs
from starcart.sinks.output import OutputFolder
from starcart.sources.array_parts import split_array_blocks
from starcart.sources.tables import read_for_parsing, read_table
from starcart.workspace import make_scratch_path


def replay_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema from all saved order files, which may overlap, and return the fact table."""
    inputs = Inputs(
        delivery=OrderSource(
            split_array_blocks(read_for_parsing(spark, data_dir, "order_files"))
        ),
        users=read_table(spark, data_dir, "user_accounts"),
        products=read_table(spark, data_dir, "product_catalog"),
    )
    output = OutputFolder(spark, make_scratch_path(spark, "output"))
    load_inputs(inputs, output)
    return output.curated.fact_order.read()
