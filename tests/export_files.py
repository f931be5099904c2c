"""A file-backed transport for the REST export source, used by the tests.

It answers the same paging questions as the HTTP export from a JSON Lines
file per table (``<export_dir>/<table>.jsonl``), so the tests need no server.
``most_rows`` caps every page below
what was asked for, and ``fail_on_page`` makes the n-th page request of a task fail.
"""

from __future__ import annotations

import json
import os

from starmart.sources.rest import ExportError


class FileFetcher:
    def __init__(self, options: dict):
        self.dir = options["export_dir"]
        self.fail_on = int(options.get("fail_on_page", 0))
        self.most = int(options.get("most_rows", 1 << 30))
        self.calls = 0

    def _rows(self, table: str, keys: list[str]) -> list[dict]:
        with open(os.path.join(self.dir, f"{table}.jsonl"), encoding="utf-8") as fh:
            rows = [json.loads(line) for line in fh if line.strip()]
        return sorted(rows, key=lambda r: [(r[k] is not None, r[k]) for k in keys])

    def split(self, table: str, key: str, n: int) -> list:
        rows = self._rows(table, [key])
        return [r[key] for r in rows[::max(1, -(-len(rows) // n))]]

    def page(self, table: str, keys: list[str], start, end, skip: int, limit: int) -> list[dict]:
        self.calls += 1
        if self.fail_on and self.calls >= self.fail_on:
            raise ExportError(f"{table}: HTTP 503")
        rows = [r for r in self._rows(table, keys) if r[keys[0]] >= start and (end is None or r[keys[0]] < end)]
        return rows[skip:skip + min(limit, self.most)]


def file_fetcher(options: dict) -> FileFetcher:
    return FileFetcher(options)
