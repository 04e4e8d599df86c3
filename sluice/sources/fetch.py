"""Fetching from an HTTP API on the executors: a paged listing and one request per key.

The transport is injected: a picklable callable ``transport(url) -> (status, body, error)``.
Requests run inside ``mapInPandas`` over keys spread across ``partitions`` tasks (the number of
concurrent requesters, so a rate limit divides among them). Each attempt becomes a row: a failed
request is data, never a lost task. Retries happen per key inside the task, with the attempt
number recorded. Because every action re-runs the requests, the result should be landed once
(``land_responses``) and read back by everything downstream.

``paged_source`` offers the listing as a data source for ``spark.read.format(...)``, with one input
partition for each page.
"""

from __future__ import annotations

import datetime as dt
import json
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# the requester travels with the task, so executors need not have this package installed
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESPONSES = "key string, url string, attempt int, requested_at timestamp_ntz, http_status int, body string, error string"

Transport = Callable[[str], tuple[int, str | None, str | None]]


def http_transport(timeout: float = 30.0) -> Transport:
    """A plain HTTP GET transport with a timeout."""

    def get(url: str):
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8"), None
        except urllib.error.HTTPError as e:
            return e.code, None, f"{e.code} {e.reason}"
        except (urllib.error.URLError, TimeoutError, OSError) as e:
            return 0, None, str(e)

    return get


def is_json_object(text: str | None) -> bool:
    """True for a body that is one whole JSON object; one that was cut short is not."""
    try:
        return isinstance(json.loads(text or ""), dict)
    except (ValueError, RecursionError):
        return False


def attempts(url: str, transport: Transport, retries: int, backoff: float) -> Iterator[tuple]:
    """``attempt``, ``requested_at``, ``http_status``, ``body`` and ``error`` of each try, up to the first valid answer."""
    for attempt in range(1, retries + 2):
        at = dt.datetime.now()
        try:
            status, body, error = transport(url)
        except Exception as e:  # a transport failure is recorded, not raised
            status, body, error = 0, None, f"{type(e).__name__}: {e}"
        yield attempt, at, status, body if status == 200 else None, error
        if status == 200 and is_json_object(body):
            break
        if backoff and attempt <= retries:
            time.sleep(backoff * attempt)


def _requester(url_template: str, transport: Transport, retries: int, backoff: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for key in pdf["key"]:
                url = url_template.format(key=key)
                out += [(key, url, *answer) for answer in attempts(url, transport, retries, backoff)]
            yield pd.DataFrame(out, columns=["key", "url", "attempt", "requested_at", "http_status", "body", "error"])

    return run


class _Page(InputPartition):
    def __init__(self, number: int):
        self.number = number


class _PageReader(DataSourceReader):
    def __init__(self, options: dict, transport: Transport):
        self.url, self.pages = options["url"], options["pages"]
        self.retries, self.backoff = int(options.get("retries", 2)), float(options.get("backoff", 0))
        self.transport = transport

    def partitions(self) -> list[InputPartition]:
        numbers = self.pages.split(",") if "," in self.pages else range(int(self.pages))
        return [_Page(int(number)) for number in numbers]

    def read(self, partition: _Page) -> Iterator[tuple]:
        for answer in attempts(self.url.format(key=partition.number), self.transport, self.retries, self.backoff):
            yield (partition.number, *answer)


def paged_source(transport: Transport, name: str = "paged_listing") -> type[DataSource]:
    """A data source to register with ``spark.dataSource.register``: one row for each request of a page.

    Options: ``url`` (with ``{key}`` for the page number), ``pages`` (how many, or a comma list of
    numbers), ``retries`` and ``backoff``. A page that fails is a row with its status and error.
    """

    class PagedListing(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return "page_no int, attempt int, requested_at timestamp_ntz, http_status int, body string, error string"

        def reader(self, schema) -> DataSourceReader:
            return _PageReader(self.options, transport)

    return PagedListing


def fetch(keys: DataFrame, key: str, url_template: str, transport: Transport, partitions: int = 4,
          retries: int = 2, backoff: float = 0.0) -> DataFrame:
    """One row per request attempt for every distinct non-null key (``url_template`` has ``{key}``)."""
    ks = keys.select(keys[key].cast("string").alias("key")).where("key IS NOT NULL").distinct()
    return ks.repartition(partitions).mapInPandas(_requester(url_template, transport, retries, backoff), RESPONSES)


def fetch_pages(spark, pages: int | list[int], url_template: str, transport: Transport, partitions: int = 4,
                retries: int = 2, backoff: float = 0.0) -> DataFrame:
    """The paged listing: one row per attempt for pages ``0..pages-1`` (or the listed page numbers)."""
    numbers = list(range(pages)) if isinstance(pages, int) else list(pages)
    df = spark.createDataFrame([(p,) for p in numbers], "page_no int")
    return fetch(df, "page_no", url_template, transport, partitions, retries, backoff)


def land_responses(responses: DataFrame, path: str) -> DataFrame:
    """Write the responses once (replacing ``path``) and return them read back."""
    responses.write.mode("overwrite").parquet(path)
    return responses.sparkSession.read.parquet(path)
