"""Dataset readers. A dataset is a folder with one Parquet file or subfolder per input table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forgepulse import schemas
from forgepulse.operators.skew import ensure_parallelism
from forgepulse.sources.exports import scan_events
from forgepulse.sources.landing import read_landed_pages

# The assumed end of a dataset, used as the default as-of time for queries.
DATASET_CLOCK = datetime(2024, 1, 31)

TABLE_SCHEMAS = {
    "repo_events": schemas.EVENT_SCHEMA,
    "feed_pages": schemas.FEED_PAGE_SCHEMA,
    "raw_events": schemas.RAW_EVENT_SCHEMA,
    "nested_events": schemas.NESTED_EVENT_SCHEMA,
    "flat_batches": schemas.FLAT_BATCH_SCHEMA,
    "source_lists": schemas.SOURCE_LIST_SCHEMA,
    "poll_runs": schemas.POLL_RUN_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` within a dataset."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a dataset's event history, which may be plain Parquet or an export."""
    return scan_events(spark, table_path(data_dir, "repo_events"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a dataset's landed feed pages."""
    return read_landed_pages(spark, table_path(data_dir, "feed_pages"))


def read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a dataset's raw JSON events with enough partitions to parse them on all cores."""
    return ensure_parallelism(
        read_table(spark, data_dir, "raw_events"), schemas.POSITION_KEY
    )
