"""Feeds that come in many pages, fetched so that a stop or a failed request loses and repeats nothing.

Pages are stored as they come, a few of every feed in each round; what is stored says where
to go on. All feeds are fetched in parallel by the executors.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.sources.layers import path_missing

# Sends one request: the feed's columns by name, and the page from 1 on; returns the page, a JSON array.
Request = Callable[[dict, int], str]
# How often a page is asked for, and the seconds before the second time, doubled each time after.
ATTEMPTS, WAIT_SECONDS = 4, 1.0
# Pages of each feed that one round fetches before they are stored.
PAGES_PER_ROUND = 3
# Feeds that one task fetches at the same time, so that waiting for one holds up no others.
FEEDS_AT_ONCE = 32


def persistent(request: Request, attempts: int = ATTEMPTS, wait_seconds: float = WAIT_SECONDS) -> Request:
    """The request, repeated after network errors; the last error is raised if it keeps failing."""
    def ask(feed: dict, page: int) -> str:
        for attempt in range(attempts):
            try:
                return request(feed, page)
            except OSError:
                if attempt + 1 == attempts:
                    raise
                time.sleep(wait_seconds * 2 ** attempt)
    return ask


def stored_pages(feeds: DataFrame, key: list[str], folder: str) -> DataFrame:
    """(key columns, page, body) of all pages stored so far; the empty page that ends a feed is one of them."""
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in feeds.select(key).schema)
    try:
        return feeds.sparkSession.read.schema(f"{ddl}, page int, body string").parquet(folder)
    except AnalysisException as e:
        if not path_missing(e):
            raise
        return feeds.sparkSession.createDataFrame([], f"{ddl}, page int, body string")


def fetch_pages(feeds: DataFrame, key: list[str], request: Request, folder: str, rounds: int | None = None) -> DataFrame:
    """Fetch the pages of all feeds that ``folder`` doesn't hold yet; return all pages that hold records.

    ``feeds`` has one row per feed, told apart by ``key``. A feed ends with its first empty
    page. Spark publishes a round's pages together when all have been fetched, so after a
    failure only that round is asked for again. ``rounds`` ends a run early.
    """
    ask, wanted = persistent(request), feeds.select(*key, F.struct("*").alias("_whole"))

    def next_pages(feed: dict, page: int) -> list[str]:
        bodies = []
        while len(bodies) < PAGES_PER_ROUND and (not bodies or bodies[-1] != "[]"):
            bodies.append(ask(feed, page + len(bodies)).strip())
        return bodies

    def fetch(batches):
        with ThreadPoolExecutor(FEEDS_AT_ONCE) as pool:
            for batch in batches:
                for k in range(0, len(batch), FEEDS_AT_ONCE):
                    part = batch.slice(k, FEEDS_AT_ONCE)
                    first = part.column("_next").to_pylist()
                    found = list(pool.map(next_pages, part.column("_whole").to_pylist(), first))
                    of = pa.array([row for row, bodies in enumerate(found) for _ in bodies], pa.int64())
                    pages = pa.array([first[row] + n for row, bodies in enumerate(found) for n in range(len(bodies))], pa.int32())
                    yield pa.RecordBatch.from_arrays([*[part.column(c).take(of) for c in key], pages, pa.array(sum(found, []), pa.string())],
                                                     names=[*key, "page", "body"])

    while rounds is None or rounds > 0:
        stored = stored_pages(feeds, key, folder)
        reached = stored.groupBy(*key).agg(F.max("page").alias("page"), F.bool_or(F.col("body") == "[]").alias("ended"))
        todo = wanted.join(reached, key, "left").where("ended IS NULL OR NOT ended").select(
            *key, "_whole", (F.coalesce("page", F.lit(0)) + 1).alias("_next"))
        if todo.isEmpty():
            break
        (todo.repartition(feeds.sparkSession.sparkContext.defaultParallelism).mapInArrow(fetch, stored.schema)
         .write.mode("append").parquet(folder))
        rounds = None if rounds is None else rounds - 1
    return stored_pages(feeds, key, folder).where("body <> '[]'")
