"""Seller feeds fetched over HTTP by the executors.

A Python data source with one input partition per feed URL: each task GETs
its URL with the API key header and yields the raw body, so feeds are fetched
in parallel and never pass through the driver. A non-2xx status or a network
error fails the task (and, after Spark's retries, the job). Because a retried
task fetches again, land the bodies (e.g. ``write_fetches``) before using them
twice.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Sequence

from pyspark import cloudpickle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FETCH_SCHEMA = "feed string, url string, run_ts timestamp_ntz, fetched_at timestamp_ntz, status int, body string"


class FeedPartition(InputPartition):
    def __init__(self, feed: str, url: str, run_ts: str | None):
        super().__init__((feed, url, run_ts))
        self.feed = feed
        self.url = url
        self.run_ts = run_ts


class FeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.feeds = json.loads(options["feeds"])
        self.run_ts = options.get("run_ts")
        self.header = options.get("api_key_header", "X-API-Key")
        self.key = options.get("api_key")
        self.timeout = float(options.get("timeout_seconds", "60"))

    def partitions(self) -> Sequence[InputPartition]:
        return [FeedPartition(f[0], f[1], f[2] if len(f) > 2 else self.run_ts) for f in self.feeds]

    def read(self, partition: FeedPartition):
        import datetime as dt
        import urllib.request

        request = urllib.request.Request(partition.url)
        if self.key:
            request.add_header(self.header, self.key)
        with urllib.request.urlopen(request, timeout=self.timeout) as response:
            status = getattr(response, "status", None) or 200
            if not 200 <= status < 300:
                raise RuntimeError(f"{partition.url} answered {status}")
            body = response.read().decode("utf-8")
        run_ts = dt.datetime.fromisoformat(partition.run_ts) if partition.run_ts else None
        fetched = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        yield (partition.feed, partition.url, run_ts, fetched, status, body)


class SellerFeedSource(DataSource):
    """``spark.read.format("seller_feeds")``: options ``feeds`` (JSON list of
    ``[feed, url]`` or ``[feed, url, run_ts]``), ``run_ts`` (default run),
    ``api_key_header`` and ``api_key``."""

    @classmethod
    def name(cls) -> str:
        return "seller_feeds"

    def schema(self) -> str:
        return FETCH_SCHEMA

    def reader(self, schema):
        return FeedReader(self.options)


def fetch_feeds(spark: SparkSession, feeds: Sequence[Sequence[str]], run_ts: str | None = None,
                api_key: str | None = None, api_key_header: str = "X-API-Key") -> DataFrame:
    """Fetch every ``(feed, url[, run_ts])`` in parallel; one row per feed fetch."""
    # Ship the source's classes by value, so executors need not install this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(SellerFeedSource)
    reader = (spark.read.format("seller_feeds").option("feeds", json.dumps([list(f) for f in feeds]))
              .option("api_key_header", api_key_header))
    if run_ts:
        reader = reader.option("run_ts", run_ts)
    if api_key:
        reader = reader.option("api_key", api_key)
    return reader.load()


def write_fetches(fetches: DataFrame, location: str) -> DataFrame:
    """Land fetched bodies as a raw response table (one fetch per row), then read them back."""
    fetches.select("run_ts", "feed", "fetched_at", "body").write.mode("append").parquet(location)
    return fetches.sparkSession.read.parquet(location)


def read_saved_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Saved response files, one body per file: ``(path, body)``.

    Reads each file whole (``wholetext``), so a multi-line JSON body stays one
    row; files are spread over tasks, never gathered on the driver.
    """
    return spark.read.text(folder, wholetext=True) \
        .select(F.input_file_name().alias("path"), F.col("value").alias("body"))
