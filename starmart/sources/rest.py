"""A partitioned Spark data source for the product's REST table export.

The export serves a table as JSON arrays of records, filtered and ordered by a
key of any type.  The reader asks for the keys at even steps through the table
and makes each span between two of them one input partition.  Every task pages
through its span on the executors, in order of the key and then of
``order`` (further columns, where keys repeat).  A page may be shorter than
asked for: only an empty one ends a span.  Each page starts at the last key
seen and skips the rows already read there, so rows that share a key all
arrive.  With ``unique_key`` (the default) rows that repeat a key are copies
and arrive once.  A failed fetch is retried a few times and then raises: a run
never ends with a silently empty table.

The transport is pluggable: the ``fetcher`` option names a factory
(``module:function``) that returns an object with ``split(table, key, n)`` and
``page(table, keys, start, end, skip, limit)``.  The default talks HTTP; the API
key is read on the executors from the environment variable named by
``api_key_env``, so it never appears in a plan or a log.

Usage::

    spark.dataSource.register(RestExportSource)
    df = (spark.read.format("rest_export")
          .option("url", "https://api.example.com").option("table", "analytics_events")
          .option("schema", ddl).option("partitions", 64).load())

or ``read_export(spark, table, schema, url=..., partitions=64)``.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import (BooleanType, DateType, DoubleType, FloatType, IntegerType,
                               LongType, StructType, TimestampNTZType, TimestampType, _parse_datatype_string)


class ExportError(RuntimeError):
    """The export answered with an error or an unreadable page."""


class HttpFetcher:
    """Pages of a PostgREST-style export over HTTP(S)."""

    def __init__(self, options: dict):
        self.url = options["url"].rstrip("/")
        self.prefix = options.get("path_prefix", "/rest/v1")
        self.timeout = float(options.get("timeout_seconds", 60))
        self.retries = int(options.get("retries", 4))
        env = options.get("api_key_env")
        self.key = os.environ.get(env, "") if env else ""

    def _headers(self) -> dict[str, str]:
        key = {"apikey": self.key, "Authorization": f"Bearer {self.key}"} if self.key else {}
        return {"Accept": "application/json"} | key

    def _open(self, table: str, request: urllib.request.Request):
        for attempt in range(self.retries + 1):
            try:
                return urllib.request.urlopen(request, timeout=self.timeout)
            except urllib.error.HTTPError as err:
                if err.code not in (429, 500, 502, 503, 504) or attempt == self.retries:
                    raise ExportError(f"{table}: HTTP {err.code}") from None
            except (urllib.error.URLError, TimeoutError) as err:
                if attempt == self.retries:
                    raise ExportError(f"{table}: {err}") from None
            time.sleep(min(30.0, 0.5 * 2 ** attempt))
        raise ExportError(f"{table}: no answer")

    def _get(self, table: str, query: list[tuple[str, str]]) -> list:
        url = f"{self.url}{self.prefix}/{table}?{urllib.parse.urlencode(query)}"
        with self._open(table, urllib.request.Request(url, headers=self._headers())) as resp:
            body = json.loads(resp.read().decode("utf-8"))
        if not isinstance(body, list):
            raise ExportError(f"{table}: page is not a JSON array")
        return body

    def _count(self, table: str) -> int:
        """The table's rows, from the Content-Range header of an empty page."""
        request = urllib.request.Request(f"{self.url}{self.prefix}/{table}?limit=0",
                                         headers=self._headers() | {"Prefer": "count=exact"})
        with self._open(table, request) as resp:
            return int(resp.headers["Content-Range"].rpartition("/")[2])

    def split(self, table: str, key: str, n: int) -> list:
        """Up to ``n`` keys at even steps through the table, the first included."""
        step = max(1, -(-self._count(table) // n))
        found = [self._get(table, [("select", key), ("order", f"{key}.asc"), ("offset", str(k * step)), ("limit", "1")])
                 for k in range(n)]
        return [page[0][key] for page in found if page]

    def page(self, table: str, keys: list[str], start, end, skip: int, limit: int) -> list[dict]:
        """Rows from key ``start`` on and below ``end`` (None: no end), after ``skip`` ones."""
        query = [("select", "*"), (keys[0], f"gte.{start}")] + [(keys[0], f"lt.{end}")] * (end is not None)
        return self._get(table, query + [("order", ",".join(f"{k}.asc" for k in keys)), ("offset", str(skip)), ("limit", str(limit))])


def make_fetcher(options: dict):
    spec = options.get("fetcher")
    if not spec:
        return HttpFetcher(options)
    module, _, factory = spec.partition(":")
    return getattr(importlib.import_module(module), factory)(options)


def _converter(data_type):
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        return lambda v: dt.datetime.fromisoformat(v.replace("Z", "")) if isinstance(v, str) else v
    if isinstance(data_type, DateType):
        return lambda v: dt.date.fromisoformat(v[:10]) if isinstance(v, str) else v
    if isinstance(data_type, (LongType, IntegerType)):
        def to_int(v):
            if isinstance(v, bool) or v is None:
                return None
            if isinstance(v, int):
                return v
            if isinstance(v, float):
                return int(v) if v.is_integer() else None
            text = str(v).strip()
            return int(text) if text.lstrip("-").isdigit() else None
        return to_int
    if isinstance(data_type, (DoubleType, FloatType)):
        return lambda v: float(v) if isinstance(v, (int, float)) else None
    if isinstance(data_type, BooleanType):
        return lambda v: v if isinstance(v, bool) else None
    return lambda v: v if v is None or isinstance(v, str) else json.dumps(v)


class KeySpan(InputPartition):
    """Keys from ``start`` on and below ``end`` (None: no end)."""

    def __init__(self, start, end):
        super().__init__((start, end))
        self.start, self.end = start, end


class RestExportReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.options = dict(options)
        self.schema = schema
        self.table = options["table"]
        self.keys = [options.get("key", "id"), *filter(None, options.get("order", "").split(","))]
        self.unique = str(options.get("unique_key", "true")).lower() == "true"
        self.page_size = int(options.get("page_size", 1000))
        self.n = max(1, int(options.get("partitions", 8)))

    def partitions(self):
        starts = list(dict.fromkeys(make_fetcher(self.options).split(self.table, self.keys[0], self.n)))
        return [KeySpan(a, b) for a, b in zip(starts, [*starts[1:], None])] or [KeySpan(None, None)]

    def read(self, partition: KeySpan) -> Iterator[tuple]:
        if partition.start is None:
            return
        fetcher = make_fetcher(self.options)
        convert = [(f.name, _converter(f.dataType)) for f in self.schema.fields]
        last, seen = partition.start, 0  # the key reached, and its rows read so far
        while rows := fetcher.page(self.table, self.keys, last, partition.end, seen, self.page_size):
            for rec in rows:
                key = rec[self.keys[0]]
                seen = seen + 1 if key == last else 1
                last = key
                if seen == 1 or not self.unique:
                    yield tuple(fn(rec.get(name)) for name, fn in convert)


class RestExportSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "rest_export"

    def schema(self):
        if "schema_json" in self.options:
            return StructType.fromJson(json.loads(self.options["schema_json"]))
        return _parse_datatype_string(self.options["schema"])

    def reader(self, schema: StructType) -> RestExportReader:
        return RestExportReader(self.options, schema)


def read_export(spark, table: str, schema: StructType, **options):
    """Read one exported table with ``schema`` (DDL taken from the StructType)."""
    spark.dataSource.register(RestExportSource)
    reader = (spark.read.format("rest_export").option("table", table)
              .option("schema_json", schema.json()))
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()
