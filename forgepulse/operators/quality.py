"""Checks on the data itself: column profiles, schema drift, and whether two tables agree."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from forgepulse.functions.times import HOUR, time_slot
from forgepulse.functions.variants import (
    document_value,
    json_kind,
    string_value,
    with_parsed_json,
)
from forgepulse.operators.sizing import summarize_in_small_tasks
from forgepulse.operators.skew import join_lookup
from forgepulse.schemas import EVENT_COLUMNS, EVENT_SCHEMA, STRING
from forgepulse.sources.scratch import materialize


def profile_events(events: DataFrame) -> DataFrame:
    """Nulls, exact distinct values, blanks, padding and greatest length of each event column.

    Values are counted first, so every measure is taken once per distinct value and in one scan.
    The counting is done by this call.
    """
    return summarize_in_small_tasks(events, _profile_columns, "column-profiles")


def _profile_columns(events: DataFrame) -> DataFrame:
    cells = F.array(*[_typed_value_struct(column) for column in EVENT_SCHEMA])
    # One row of weight 0 gives every column its line even if the table is empty.
    placeholder = events.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("weight")
    )
    weighted = events.withColumn("weight", F.lit(1)).unionByName(placeholder, True)
    values = (
        weighted.select("weight", F.inline(cells))
        .groupBy("column_name", "text", "time")
        .agg(F.sum("weight").alias("rows"))
    )

    text = F.col("text")
    missing = text.isNull() & F.col("time").isNull()
    is_text = F.col("column_name").isin(
        [c.name for c in EVENT_SCHEMA if c.dataType == STRING]
    )
    blank = F.trim(text) == ""

    def rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    return values.groupBy("column_name").agg(
        F.sum("rows").alias("total_rows"),
        rows_where(missing).alias("nulls"),
        F.count_if(~missing).alias("distinct_values"),
        F.when(is_text, rows_where(blank)).alias("blanks"),
        F.when(is_text, rows_where(~blank & (F.trim(text) != text))).alias("padded"),
        F.max(F.length(text)).alias("max_length"),
    )


def _typed_value_struct(column: StructField) -> Column:
    """A value with its column's name, in the field for its type."""
    value, nothing = F.col(column.name), F.lit(None)
    text, time = (value, nothing) if column.dataType == STRING else (nothing, value)
    return F.struct(
        F.lit(column.name).alias("column_name"), text.alias("text"), time.alias("time")
    )


def profile_payload_keys(raw: DataFrame) -> DataFrame:
    """Which keys each event type sends directly under `payload`, of which JSON kind, and when.

    A key or kind that first appears late, or stops appearing, shows that the feed has changed.
    """
    shape = "struct<type: variant, payload: map<string, variant>>"
    events = with_parsed_json(raw, F.col("event_json"))
    entries = events.withColumn("event", document_value(as_type=shape)).select(
        "fetched_at",
        string_value(F.col("event.type")).alias("type"),
        # A plain `explode` would get a filter for empty maps, which parses the text once more.
        F.explode_outer("event.payload").alias("payload_key", "value"),
    )
    return (
        entries.filter(F.col("payload_key").isNotNull())
        .groupBy("type", "payload_key", json_kind(F.col("value")).alias("kind"))
        .agg(
            F.count("*").alias("count"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )


def find_mismatched_rows(table: DataFrame, export: DataFrame) -> DataFrame:
    """The distinct event rows whose `table_copies` and `export_copies` differ. Nulls match.

    The sides are first compared by a 64-bit checksum for each hour of `inserted_at`, and only the
    rows of hours that disagree are shuffled. A faithful export thus costs no shuffle of rows.
    """
    in_table = F.col("in_table")
    row_hash = _row_hash(EVENT_COLUMNS)
    both = (
        table.select(*EVENT_COLUMNS, F.lit(True).alias("in_table"))
        .union(export.select(*EVENT_COLUMNS, F.lit(False)))
        .withColumn("hour", time_slot(F.col("inserted_at"), HOUR))
    )
    balance = F.sum(F.when(in_table, row_hash).otherwise(-row_hash)).alias("balance")
    hours = (
        both.groupBy("hour").agg(balance).filter(F.col("balance") != 0).select("hour")
    )
    return (
        join_lookup(both, materialize(hours, "differing-hours"), ["hour"], "left_semi")
        .groupBy(*EVENT_COLUMNS)
        .agg(
            F.count_if(in_table).alias("table_copies"),
            F.count_if(~in_table).alias("export_copies"),
        )
        .filter(F.col("table_copies") != F.col("export_copies"))
    )


def fingerprint(rows: DataFrame) -> Row:
    """The number of `rows` and a `checksum` that ignores their order. Needs no shuffle of rows."""
    checksum = F.sum(_row_hash(rows.columns))
    return rows.agg(F.count("*").alias("rows"), checksum.alias("checksum")).first()


def _row_hash(columns: list[str]) -> Column:
    """A row's hash, in a type wide enough to be summed over any table."""
    # The hash skips nulls, so without the flags a value could move to a null neighbour unseen.
    return F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(28,0)")
