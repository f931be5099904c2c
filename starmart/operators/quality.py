"""Data-quality checks of a warehouse refresh, each returned as a DataFrame.

Every check is a small aggregate over the tables, so the whole report is one
set of distributed jobs; nothing is collected to the driver.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import keys
from starmart.plans.warehouse import PRIMARY_KEYS, TABLES, Warehouse

RAW_DAILY = "daily_tool_usage"
ROW_COUNT_ORDER = ("dim_tools", "dim_time", "dim_event_types", "dim_sessions", "fact_analytics",
                   "fact_daily_kpis")


def _key_violations(df: DataFrame, table: str, key) -> DataFrame:
    return (df.select(key.alias("key_value"))
            .groupBy("key_value").agg(F.count(F.lit(1)).alias("occurrences"))
            .where((F.col("occurrences") > 1) | F.col("key_value").isNull())
            .select(F.lit(table).alias("table_name"), F.col("key_value").cast("string").alias("key_value"), "occurrences"))


def check_primary_keys(warehouse: Warehouse, daily_raw: DataFrame | None = None) -> DataFrame:
    """One row per NULL or repeated key value in the six tables and the raw feed.

    The raw feed is keyed by ``YYYY-MM-DD_<tool_name>``; repeated copies of a
    published row show up as repeated keys.
    """
    checks = [_key_violations(df, name, F.col(PRIMARY_KEYS[name]))
              for name, df in warehouse.tables().items()]
    if daily_raw is not None:
        checks.append(_key_violations(daily_raw, RAW_DAILY,
                                      keys.kpi_key(F.col("date"), F.col("tool_name"))))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def check_row_counts(warehouse: Warehouse) -> DataFrame:
    """Exactly six rows: each table's row count."""
    tables = warehouse.tables()
    out = None
    for name in ROW_COUNT_ORDER:
        part = tables[name].agg(F.lit(name).alias("table_name"),
                                F.count(F.lit(1)).alias("records"))
        out = part if out is None else out.unionByName(part)
    return out


def check_freshness(fact: DataFrame, events: DataFrame, as_of: datetime,
                    max_age_seconds: int = 7200) -> DataFrame:
    """Latest load stamp and event time, age in whole seconds at ``as_of``, freshness flag."""
    stamps = (fact.select(F.col("created_at").cast("timestamp_ntz").alias("c"),
                          F.lit(None).cast("timestamp_ntz").alias("e"))
              .unionByName(events.select(F.lit(None).cast("timestamp_ntz").alias("c"),
                                         F.col("timestamp").cast("timestamp_ntz").alias("e"))))
    both = stamps.agg(F.max("c").alias("latest_created_at"), F.max("e").alias("latest_event_at"))
    as_of_col = keys.stamp(as_of)
    age = F.floor((F.unix_micros(as_of_col.cast("timestamp"))
                   - F.unix_micros(F.col("latest_created_at").cast("timestamp"))) / F.lit(1e6))
    return (both
            .select(F.col("latest_created_at").cast("timestamp_ntz").alias("latest_created_at"),
                    F.when(F.col("latest_created_at").isNotNull(),
                           F.col("latest_event_at")).cast("timestamp_ntz").alias("latest_event_at"),
                    age.cast("bigint").alias("age_seconds"))
            .withColumn("is_fresh", F.coalesce(F.col("age_seconds") <= F.lit(max_age_seconds),
                                               F.lit(False))))


RELATIONSHIPS = [
    ("fact_analytics.tool_key->dim_tools", "fact_analytics", "tool_key", "dim_tools", "tool_key"),
    ("fact_analytics.time_key->dim_time", "fact_analytics", "time_key", "dim_time", "time_key"),
    ("fact_analytics.session_key->dim_sessions", "fact_analytics", "session_key", "dim_sessions",
     "session_key"),
    ("fact_analytics.event_type_key->dim_event_types", "fact_analytics", "event_type_key",
     "dim_event_types", "event_type_key"),
    ("fact_daily_kpis.tool_key->dim_tools", "fact_daily_kpis", "tool_key", "dim_tools", "tool_key"),
    ("fact_daily_kpis.date->dim_time", "fact_daily_kpis", "date", "dim_time", "date"),
]


def check_referential_integrity(warehouse: Warehouse) -> DataFrame:
    """Six rows: non-NULL fact keys that match no dimension row.

    Each fact is read once and reduced to (relationship, key, rows) before the anti
    join, so the join runs on distinct keys, not on fact rows.
    """
    tables = warehouse.tables()
    # Short numbers stand for the relationships' names until the rows are few.
    numbered = [(str(i), *relationship) for i, relationship in enumerate(RELATIONSHIPS)]
    orphans = None
    for fact_name in dict.fromkeys(fact for _, _, fact, *_ in numbered):
        mine = [(i, fk, dim_name, pk) for i, _, fact, fk, dim_name, pk in numbered if fact == fact_name]
        fact = tables[fact_name].select([F.col(fk).cast("string").alias(i) for i, fk, _, _ in mine])
        used = (fact.unpivot([], fact.columns, "_i", "_k").where(F.col("_k").isNotNull())
                .groupBy("_i", "_k").agg(F.count(F.lit(1)).alias("_n")))
        known = None
        for i, _, dim_name, pk in mine:
            dim = tables[dim_name].select(F.lit(i).alias("_i"), F.col(pk).cast("string").alias("_k"))
            known = dim if known is None else known.unionByName(dim)
        part = used.join(known, ["_i", "_k"], "left_anti").groupBy("_i").agg(F.sum("_n").alias("orphan_rows"))
        orphans = part if orphans is None else orphans.unionByName(part)
    names = orphans.sparkSession.createDataFrame([(i, name) for i, name, *_ in numbered], "_i string, relationship string")
    return (names.join(orphans, "_i", "left").fillna(0, ["orphan_rows"]).drop("_i")
            .withColumn("passed", F.col("orphan_rows") == 0))


def reconcile_counts(sources: dict[str, DataFrame], expected: DataFrame | None) -> DataFrame:
    """Expected versus actual rows per source table.

    ``expected`` has columns ``table_name, expected``, as stated by whoever sent
    the tables.  The percentage is of the expected count; status is match,
    missing, extra, or unknown for a table without one.
    """
    actual = None
    for name, df in sources.items():
        part = df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("actual"))
        actual = part if actual is None else actual.unionByName(part)
    if expected is None:
        joined = actual.withColumn("expected", F.lit(None).cast("bigint"))
    else:
        joined = actual.join(expected.select("table_name", F.col("expected").cast("bigint")), "table_name", "left")
    delta = F.col("actual") - F.col("expected")
    d100 = F.try_divide(delta.cast("double") * F.lit(100.0),
                        F.when(F.col("expected") != 0, F.col("expected")).cast("double"))
    from starmart.functions.numbers import sql_round
    return joined.select(
        "table_name", "expected", "actual",
        delta.alias("delta"),
        sql_round(d100, 1).alias("delta_pct"),
        F.when(F.col("expected").isNull(), "unknown").when(delta == 0, "match")
         .when(delta < 0, "missing").otherwise("extra").alias("status"))


def quality_report(spark: SparkSession, warehouse: Warehouse, daily_raw: DataFrame,
                   events: DataFrame, sources: dict[str, DataFrame], expected: DataFrame | None,
                   as_of: datetime, max_age_seconds: int = 7200) -> DataFrame:
    """One pass/fail table over every check.

    Columns ``check_name, subject, observed, passed``; unless a check says
    otherwise, passed means observed = 0.
    """
    from starmart.operators import dashboards

    def rows(df, check, subject, observed, passed=None):
        obs = observed.cast("bigint")
        return df.select(F.lit(check).alias("check_name"), subject.alias("subject"),
                         obs.alias("observed"),
                         (passed if passed is not None else obs == 0).alias("passed"))

    pk = check_primary_keys(warehouse, daily_raw)
    pk_tables = spark.createDataFrame([(t,) for t in list(TABLES) + [RAW_DAILY]], "table_name string")
    pk_counts = pk_tables.join(pk.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")),
                               "table_name", "left").fillna(0, ["n"])
    parts = [rows(pk_counts, "primary_key", F.col("table_name"), F.col("n"))]
    rc = check_row_counts(warehouse)
    parts.append(rows(rc, "row_count", F.col("table_name"), F.col("records"), F.col("records") > 0))
    fr = check_freshness(warehouse.fact_analytics, events, as_of, max_age_seconds)
    parts.append(rows(fr, "freshness", F.lit("fact_analytics"), F.col("age_seconds"),
                      F.col("is_fresh")))
    ri = check_referential_integrity(warehouse)
    parts.append(rows(ri, "referential_integrity", F.col("relationship"), F.col("orphan_rows")))
    rec = reconcile_counts(sources, expected)
    parts.append(rows(rec, "reconciliation", F.col("table_name"), F.col("delta"),
                      F.when(F.col("status") != "unknown", F.col("status") == "match")))
    rejected = warehouse.rejected
    fact_of = {"analytics_events": "fact_analytics", "daily_tool_usage": "fact_daily_kpis"}
    rej_subjects = spark.createDataFrame(list(fact_of.items()), "source_table string, subject string")
    rej_counts = rej_subjects.join(
        rejected.groupBy("source_table").agg(F.count(F.lit(1)).alias("n")),
        "source_table", "left").fillna(0, ["n"])
    parts.append(rows(rej_counts, "rejected_rows", F.col("subject"), F.col("n")))
    hc = dashboards.health_check(warehouse.fact_analytics, warehouse.fact_daily_kpis)
    parts.append(rows(hc, "", F.col("table_name"), F.col("null_tool_keys"))
                 .withColumn("check_name", F.when(F.col("subject") == "fact_analytics",
                                                  "null_tool_keys")
                             .otherwise("downloads_exceed_uploads")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_summary(warehouse: Warehouse) -> DataFrame:
    """Per table: rows and key values that are NULL or repeated, from one
    aggregation per table (used before publishing a snapshot)."""
    out = None
    for name, df in warehouse.tables().items():
        per_key = (df.select(F.col(PRIMARY_KEYS[name]).alias("k"))
                   .groupBy("k").agg(F.count(F.lit(1)).alias("n")))
        part = per_key.agg(F.lit(name).alias("table_name"),
                           F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
                           F.count_if((F.col("n") > 1) | F.col("k").isNull()).alias("violating_keys"))
        out = part if out is None else out.unionByName(part)
    return out
