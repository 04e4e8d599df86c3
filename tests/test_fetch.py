"""Fetch on executors with a file-backed transport: every attempt is a row, retries are bounded."""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import functions as F

from sluice.sources.fetch import fetch, fetch_pages, land_responses
from sluice.sources.pages import unnest_pages


class FileTransport:
    """Serves made-up responses from a folder: ``<name>.json`` is a 200, a missing file a 503."""

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self, url: str):
        p = Path(self.folder) / (url.split("/")[-1] + ".json")
        if p.exists():
            return 200, p.read_text(), None
        return 503, None, "503 Service Unavailable"


def test_pages_then_keys(spark, scratch):
    folder = Path(scratch) / "api"
    folder.mkdir()
    (folder / "page-0.json").write_text(json.dumps({"10": {"appid": 10}, "20": {"appid": 20}}))
    (folder / "page-1.json").write_text(json.dumps({"0": {"appid": None}, "30": {"appid": 30}}))
    (folder / "app-10.json").write_text(json.dumps({"appid": 10, "name": "a"}))
    (folder / "app-30.json").write_text(json.dumps({"appid": 30, "name": "c"}))
    t = FileTransport(str(folder))
    pages = land_responses(fetch_pages(spark, 3, "file://api/page-{key}", t, partitions=2, retries=1), f"{scratch}/pages")
    assert pages.count() == 2 + 2  # page 2 fails twice
    as_pages = pages.select(
        F.monotonically_increasing_id().alias("page_fetch_id"), F.lit("2024-03-17").cast("date").alias("run_date"),
        F.col("key").cast("int").alias("page_no"), F.col("requested_at").alias("fetched_at"), "http_status", "body", "error",
    )
    keys = unnest_pages(as_pages, [("appid", "bigint")]).where("appid IS NOT NULL")
    assert sorted(r["appid"] for r in keys.collect()) == [10, 20, 30]
    details = land_responses(fetch(keys, "appid", "file://api/app-{key}", t, partitions=3, retries=2), f"{scratch}/details")
    by_key = {}
    for r in details.collect():
        by_key.setdefault(r["key"], []).append((r["attempt"], r["http_status"]))
    assert sorted(by_key["10"]) == [(1, 200)]
    assert sorted(by_key["20"]) == [(1, 503), (2, 503), (3, 503)]
    assert sorted(by_key["30"]) == [(1, 200)]
