"""Fetching paged feeds through failures and stops, with a made-up API that logs its requests."""

import json
import os
import time

import pytest

from vitrine.sources.paged_feeds import fetch_pages, persistent


def logged_api(folder, fail_at=None):
    """Feed number n has n full pages of two records; every request leaves a file behind."""
    def request(feed, page):
        with open(os.path.join(folder, f"{feed['name']}-{page}"), "a") as log:
            log.write("x")
        if (feed["name"], page) == fail_at:
            raise ConnectionError("made up")
        return json.dumps([{"id": 10 * page + k} for k in range(2)] if page <= feed["n"] else [])
    return request


def test_a_stopped_fetch_goes_on_without_loss_or_repeats(spark, tmp_path):
    feeds = spark.createDataFrame([(f"f{n}", n) for n in range(9)], "name string, n int").selectExpr("*", "'x' AS feed")
    log, store = tmp_path / "log", str(tmp_path / "pages")
    log.mkdir()
    fetch_pages(feeds, ["name"], logged_api(str(log)), store, rounds=1)
    pages = fetch_pages(feeds, ["name"], logged_api(str(log)), store)
    want = {(f"f{n}", p, json.dumps([{"id": 10 * p + k} for k in range(2)])) for n in range(9) for p in range(1, n + 1)}
    found = [tuple(r) for r in pages.collect()]
    assert len(found) == len(want) and set(found) == want
    assert all((log / name).read_text() == "x" for name in os.listdir(log))  # no page was asked for twice
    assert len(os.listdir(log)) == len(want) + 9


def test_failed_requests_are_repeated_with_growing_waits(monkeypatch):
    waits, answers = [], iter([ConnectionError(), TimeoutError(), "[]"])
    monkeypatch.setattr("time.sleep", waits.append)

    def request(feed, page):
        answer = next(answers)
        if isinstance(answer, Exception):
            raise answer
        return answer
    assert persistent(request, attempts=3, wait_seconds=1)({}, 1) == "[]" and waits == [1, 2]


def test_a_page_that_keeps_failing_fails_the_run_and_keeps_what_is_stored(spark, tmp_path, monkeypatch):
    feeds = spark.createDataFrame([("a", 5), ("b", 1)], "name string, n int")
    log, store = tmp_path / "log", str(tmp_path / "pages")
    log.mkdir()
    monkeypatch.setattr("vitrine.sources.paged_feeds.persistent", lambda request: persistent(request, 2, 0))
    with pytest.raises(Exception, match="made up"):
        fetch_pages(feeds, ["name"], logged_api(str(log), fail_at=("a", 5)), store)
    pages = fetch_pages(feeds, ["name"], logged_api(str(log)), store)
    assert sorted((r.name, r.page) for r in pages.collect()) == [("a", p) for p in range(1, 6)] + [("b", 1)]
    assert (log / "a-1").read_text() == "x"


def test_a_slow_feed_holds_up_no_others(spark, tmp_path):
    feeds = spark.createDataFrame([(f"f{n}",) for n in range(16)], "name string").coalesce(1)
    log = tmp_path / "log"
    log.mkdir()

    def request(feed, page):
        """Answers once more feeds are being fetched than there are tasks at a time."""
        (log / feed["name"]).touch()
        end = time.monotonic() + 20
        while len(os.listdir(log)) < 10:
            assert time.monotonic() < end, "each feed waits for the one before"
            time.sleep(0.05)
        return "[1]" if page == 1 else "[]"
    assert fetch_pages(feeds, ["name"], request, str(tmp_path / "pages")).count() == 16
