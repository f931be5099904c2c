"""What a paged REST export delivered: the rows of the three source tables, each
once, and an account of the pages.

Pages are landed as they were fetched (see :mod:`starmart.sources.event_pages`):
some failed, some overlap, and some came twice.  ``row_offset`` is the row that a
page was asked to start at, so the pages' ranges show which rows of a table were
never fetched and which were fetched again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.ranges import merge_ranges, missing_ranges
from starmart.sources import event_pages as pages_of
from starmart.sources.tables import SOURCE_SCHEMAS

TABLES = ("analytics_events", "daily_tool_usage", "session_analysis")


def _field(record: Column, field: T.StructField) -> Column:
    """A record's value in the table's type; text of an integer counts as one, and
    anything else that doesn't fit is NULL."""
    if isinstance(field.dataType, T.TimestampNTZType):
        return pages_of._iso_timestamp(record, field.name)
    if isinstance(field.dataType, T.DateType):
        return pages_of._iso_date(record, field.name)
    if isinstance(field.dataType, T.StringType):
        return pages_of._text(record, field.name)
    number = F.try_variant_get(record, f"$.{field.name}", "bigint")
    text = pages_of._string_only(record, field.name)
    return (F.when(pages_of._kind(record, field.name).isin(*pages_of._INTEGER_TYPES), number)
            .when(text.rlike(pages_of._INT_TEXT), text.try_cast("bigint")).cast(field.dataType))


def landed_rows(pages: DataFrame, table: str) -> DataFrame:
    """The rows of ``table`` that ``pages`` delivered, in the table's columns.

    Events and usage have one row for each ``id``, that of the smallest page with
    it.  Sessions have no such key: equal rows count once.
    """
    mine, schema = pages.where(F.col("source_table") == table), SOURCE_SCHEMAS[table]
    if table == "analytics_events":
        return pages_of.typed_records(mine).drop("page_id")
    record = F.col("_e")
    records = pages_of.page_records(mine).where(pages_of._record_ok(record, F.col("source_table"))).select(
        "page_id", "pos", *[_field(record, field).alias(field.name) for field in schema.fields])
    if table == "session_analysis":
        return records.drop("page_id", "pos").distinct()
    others = [name for name in schema.names if name != "id"]
    first = F.min_by(F.struct(*others), F.struct("page_id", "pos")).alias("row")
    return records.groupBy("id").agg(first).select("id", *[F.col(f"row.{name}") for name in others])


def new_rows(table: DataFrame, landed: DataFrame) -> DataFrame:
    """Those ``landed`` rows that ``table`` doesn't have yet, by ``id`` or, in a table
    without one, as a whole."""
    if "id" in table.columns:
        return landed.join(table.select("id"), "id", "left_anti")
    known = table.select([F.col(name).alias(f"_{name}") for name in table.columns])
    same = [landed[name].eqNullSafe(known[f"_{name}"]) for name in table.columns]
    return landed.join(known, same, "left_anti")


def with_landed(table: DataFrame, landed: DataFrame) -> DataFrame:
    """``table`` and the :func:`new_rows` of ``landed``."""
    return table.unionByName(new_rows(table, landed))


def _page_summary(pages: DataFrame) -> DataFrame:
    """Each page with its numbers of records and of records without a key."""
    records = F.when(F.col("status") == "ok", F.try_variant_get("_v", "$", "array<variant>"))
    rejected = F.filter(records, lambda e: ~pages_of._record_ok(e, F.col("source_table")))
    return pages_of.page_status(pages).select(
        "source_table", "page_id", "row_offset", "status", F.coalesce(F.size(records), F.lit(0)).alias("records"),
        F.coalesce(F.size(rejected), F.lit(0)).alias("rejected"))


def fetched_ranges(pages: DataFrame) -> DataFrame:
    """``(source_table, first_row, end_row)``: the rows of each table that usable
    pages cover."""
    return merge_ranges(_page_summary(pages).where("status = 'ok'").select(
        "source_table", F.col("row_offset").alias("first_row"), (F.col("row_offset") + F.col("records")).alias("end_row")), "source_table")


def never_fetched(pages: DataFrame) -> DataFrame:
    """``(source_table, first_row, end_row)``: the rows to ask the export for again."""
    return missing_ranges(fetched_ranges(pages), "source_table")


def extract_report(pages: DataFrame) -> DataFrame:
    """How complete the landed pages are, per source table.

    ``pages`` and ``failed_pages`` count each page once.  Of the ``records`` on
    usable pages some are ``rejected``, having no key, and some ``repeated``; the
    rest are ``rows_landed``.  ``refetched_rows`` lie on more than one page, by
    their row numbers, and ``missing_rows``, in ``gaps`` ranges, on none.
    """
    by_page = _page_summary(pages)
    counts = by_page.groupBy("source_table").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(F.col("status") != "ok").alias("failed_pages"),
        F.sum("records").alias("records"), F.sum("rejected").alias("rejected"))
    landed = None
    for table in TABLES:
        part = landed_rows(pages, table).agg(F.lit(table).alias("source_table"), F.count(F.lit(1)).alias("rows_landed"))
        landed = part if landed is None else landed.unionByName(part)
    ranges = fetched_ranges(pages)
    size = F.sum(F.col("end_row") - F.col("first_row"))
    covered = ranges.groupBy("source_table").agg(size.alias("covered"))
    missing = missing_ranges(ranges, "source_table").groupBy("source_table").agg(size.alias("missing_rows"), F.count(F.lit(1)).alias("gaps"))
    return (counts.join(landed, "source_table").join(covered, "source_table", "left").join(missing, "source_table", "left")
            .select("source_table", "pages", "failed_pages", "records", "rejected",
                    (F.col("records") - F.col("rejected") - F.col("rows_landed")).alias("repeated"), "rows_landed",
                    (F.col("records") - F.coalesce("covered", F.lit(0))).alias("refetched_rows"),
                    F.coalesce("missing_rows", F.lit(0)).alias("missing_rows"), F.coalesce("gaps", F.lit(0)).alias("gaps")))
