"""Parse landed responses and select the accepted pages of each fetch.

The poller paginates through a source and stops at the first failed or empty page. A rate limit
restarts the fetch, so only its last attempt is used. If that attempt was also rate limited, the
fetch yields nothing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.variants import (
    ANY_OBJECT,
    document_value,
    json_array_elements,
    json_kind,
    string_or_integer_value,
    string_value,
    with_parsed_json,
)
from forgepulse.schemas import FETCH_KEY

MAX_PAGES = 5

HTTP_OK = 200
HTTP_RATE_LIMITED = 403

_ID_ONLY_SCHEMA = "array<struct<id: variant>>"


def classify_pages(pages: DataFrame) -> DataFrame:
    """Add each response's parsed `document`, `event_count` and `result`. Supports streaming.

    The result is `events` for a page that contains events. Otherwise it is `network_error`,
    `rate_limited`, `http_error`, `bad_body`, or `complete` for the empty page that ends a feed.
    """
    status = F.col("status")
    count = F.col("event_count")
    result = (
        F.when(status.isNull(), "network_error")
        .when(status == HTTP_RATE_LIMITED, "rate_limited")
        .when(status != HTTP_OK, "http_error")
        .when(count.isNull(), "bad_body")
        .when(count == 0, "complete")
        .otherwise("events")
    )
    return (
        with_parsed_json(pages, F.when(status == HTTP_OK, F.col("body")))
        .withColumn(
            "event_count", F.array_size(document_value(as_type=f"array<{ANY_OBJECT}>"))
        )
        .withColumn("result", result)
    )


def page_element(position: Column, path: str = "") -> Column:
    """Extract the JSON value at `path` from the element at `position` in a page's document."""
    return document_value(
        F.concat(F.lit("["), position.cast("string"), F.lit(f"]{path}"))
    )


def page_ids() -> Column:
    """Build page content: an array of the elements' `id` values that are JSON strings."""
    ids = F.transform(
        document_value(as_type=_ID_ONLY_SCHEMA), lambda event: string_value(event["id"])
    )
    return F.array_compact(ids)


def assemble_fetches(
    pages: DataFrame, max_pages: int = MAX_PAGES, content: Column | None = None
) -> DataFrame:
    """Aggregate pages into one row per fetch, including fetches with no accepted pages.

    Columns are the fetch key, `source_repo`, `first_fetched_at`, the last `attempt`, that attempt's
    final status (`ending`), its accepted `pages` and the `count` of their elements. Each page
    has its `page` number, `source_repo`, `event_count` and the value of `content`, which is an
    optional expression over its `body` and `document`.

    Bodies are parsed once, on the map side, and only `content` is shuffled. A fetch is aggregated
    into one slot per page number, so its size is bounded regardless of the number of retries.
    """
    if max_pages < 1:
        raise ValueError(f"max_pages must be at least 1, not {max_pages}")
    page_number = F.col("page")
    capped_pages = pages.withColumn(
        "body", F.when(page_number.between(1, max_pages), F.col("body"))
    )
    content_cols = [] if content is None else [content.alias("content")]
    response = F.struct(
        "page", "attempt", "source_repo", "result", "event_count", *content_cols
    )
    latest_responses = [
        F.max_by("response", F.when(page_number == slot, F.col("attempt")))
        for slot in range(1, max_pages + 1)
    ]
    fetches = (
        classify_pages(capped_pages)
        .withColumn("response", response)
        .groupBy(*FETCH_KEY)
        .agg(
            F.min("source_repo").alias("source_repo"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("attempt").alias("attempt"),
            F.array(*latest_responses).alias("pages"),
        )
    )
    return _truncate_at_first_bad_page(fetches, max_pages)


def _truncate_at_first_bad_page(fetches: DataFrame, max_pages: int) -> DataFrame:
    stop_page = F.col("stop")
    last_attempt_pages = F.filter(
        "pages", lambda page: page["attempt"] == F.col("attempt")
    )
    first_bad_page = F.get(
        F.filter("pages", lambda page: page["result"] != "events"), 0
    )
    reached_cap = F.array_contains("pages.page", max_pages)
    final_status = F.coalesce(
        stop_page["result"], F.when(reached_cap, "capped").otherwise("unfinished")
    )

    def is_accepted(page: Column) -> Column:
        before_stop = (page["page"] < stop_page["page"]) & (
            stop_page["result"] != "rate_limited"
        )
        return stop_page.isNull() | before_stop

    count = F.aggregate(
        "pages.event_count", F.lit(0).cast("long"), lambda total, n: total + n
    )
    return (
        fetches.withColumn("pages", last_attempt_pages)
        .withColumn("stop", first_bad_page)
        .withColumns({"ending": final_status, "pages": F.filter("pages", is_accepted)})
        .withColumn("count", count)
        .drop("stop")
    )


def accept_pages(
    pages: DataFrame, max_pages: int = MAX_PAGES, content: Column | None = None
) -> DataFrame:
    """Return one row per accepted page, with its `event_count` and optional `content`."""
    fetches = assemble_fetches(pages, max_pages, content)
    columns = ["source_repo", "attempt", "page", "event_count"]
    content_cols = [] if content is None else ["content"]
    return fetches.select(*FETCH_KEY, F.inline("pages")).select(
        *FETCH_KEY, *columns, *content_cols
    )


def unnest_content(fetches: DataFrame) -> DataFrame:
    """Explode accepted pages' `content` to one row per element, with lineage, `pos` and fields."""
    lineage_cols = [*FETCH_KEY, "source_repo", "page"]
    return (
        fetches.select(*FETCH_KEY, F.inline("pages"))
        .select(*lineage_cols, F.posexplode("content").alias("pos", "element"))
        .select(*lineage_cols, "pos", "element.*")
    )


def explode_pages(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Explode accepted pages to one row per element, valid or not, with its lineage columns."""

    def build_raw_event(element: Column, position: Column) -> Column:
        is_object = element["head"].isNotNull()
        variant = page_element(position)
        is_verbatim = is_object | ~json_kind(variant).isin("string", "null")
        return F.struct(
            F.when(is_object, "object").otherwise(json_kind(variant)).alias("kind"),
            string_or_integer_value(element["head"]["id"]).alias("id"),
            F.when(is_verbatim, element["text"])
            .otherwise(F.to_json(variant))
            .alias("event_json"),
        )

    # Splitting the body is far cheaper than serializing variants, but it unquotes string elements.
    json_strings = json_array_elements(F.col("body")).alias("text")
    elements = F.arrays_zip(
        document_value(as_type=_ID_ONLY_SCHEMA).alias("head"), json_strings
    )
    return unnest_content(
        assemble_fetches(pages, max_pages, F.transform(elements, build_raw_event))
    )


def source_counts(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Count the accepted elements per fetch, including fetches with none."""
    return assemble_fetches(pages, max_pages).select(*FETCH_KEY, "source_repo", "count")
