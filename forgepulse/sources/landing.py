"""The landing zone, where the poller writes one row per response as Parquet or JSON Lines.

Each run must land in a single file, because the page cutoff and the budget apply to the whole run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.operators.skew import ensure_parallelism
from forgepulse.schemas import FEED_PAGE_SCHEMA, PAGE_KEY, STRING, schema
from forgepulse.sources.tables import Table

FORMATS = ("parquet", "jsonl")

MALFORMED_LINE_SCHEMA = schema(file=STRING, line=STRING)

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}
_REQUIRED_COLUMNS = [*PAGE_KEY, "source_repo", "fetched_at"]


def serialize_pages(pages: DataFrame) -> DataFrame:
    """Serialize each page to a JSON `line` column, alongside its `run_id`."""
    line = F.to_json(F.struct(*FEED_PAGE_SCHEMA.names), _JSON_OPTIONS)
    return pages.select("run_id", line.alias("line"))


def write_landing_lines(lines: DataFrame, location: str) -> None:
    """Append the `line` column as JSON Lines, keeping each run within a single file."""
    writer = (
        lines.repartition("run_id").select("line").write.option("maxRecordsPerFile", 0)
    )
    writer.mode("append").text(location)


def read_landed_pages(
    spark: SparkSession,
    location: str,
    file_format: str = "parquet",
    dead_letter_table: Table | None = None,
) -> DataFrame:
    """Read landed pages with their declared schema. Malformed lines go to `dead_letter_table`."""
    raw_df = _open(spark.read, location, file_format)
    return ensure_parallelism(decode_landed(raw_df, dead_letter_table), PAGE_KEY)


def stream_landed_files(
    spark: SparkSession, location: str, file_format: str = "parquet"
) -> DataFrame:
    """Stream landed files as pages (Parquet) or as raw lines for `decode_landed` (JSON Lines)."""
    return _open(spark.readStream, location, file_format)


def decode_landed(
    raw_df: DataFrame, dead_letter_table: Table | None = None
) -> DataFrame:
    """Parse landed data into pages, idempotently writing malformed lines to `dead_letter_table`."""
    if "line" not in raw_df.columns:
        return raw_df

    options = {**_JSON_OPTIONS, "columnNameOfCorruptRecord": "unreadable"}
    page = F.from_json("line", schema(FEED_PAGE_SCHEMA, unreadable=STRING), options)
    # Flatten with a generator so that the filters below do not parse each line again.
    parsed_df = raw_df.filter(F.trim("line") != "").select(
        "file", "line", F.inline(F.array(page))
    )
    is_valid = F.col("unreadable").isNull()
    for name in _REQUIRED_COLUMNS:
        is_valid &= F.col(name).isNotNull()
    if dead_letter_table is not None:
        dead_letter_table.append_missing(parsed_df.filter(~is_valid))
    return parsed_df.filter(is_valid).select(*FEED_PAGE_SCHEMA.names)


def _open(reader, location: str, file_format: str) -> DataFrame:
    if file_format not in FORMATS:
        raise ValueError(f"file_format must be one of {FORMATS}, not {file_format!r}")
    reader = reader.option("recursiveFileLookup", True)
    if file_format == "parquet":
        return reader.schema(FEED_PAGE_SCHEMA).parquet(location)
    return (
        reader.text(location)
        .select("_metadata.file_path", "value")
        .toDF(*MALFORMED_LINE_SCHEMA.names)
    )
