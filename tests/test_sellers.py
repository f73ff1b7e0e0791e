"""Seller feeds: decoding, latest fetch per run, flattening."""

import datetime as dt
from decimal import Decimal

import pytest

from vitrine.plans.sellers import decode_responses, latest_fetches, seller_rows

RESPONSES = "run_ts timestamp_ntz, feed string, fetched_at timestamp_ntz, body string"
BODY = ('[{"seller_id": 0, "status": "basic", "risk_score": 0.7312}, '
        '{"seller_id": 1, "status": "premium", "risk_score": 1.0}]')


def responses(spark, rows):
    return spark.createDataFrame(rows, RESPONSES)


def test_one_stage_row_and_flat_target_rows(spark):
    d1, d2 = dt.datetime(2022, 8, 25), dt.datetime(2022, 8, 26)
    df = responses(spark, [(d1, "f", d1, BODY), (d2, "f", d2, BODY), (d2, "g", d2, "[]")])
    staged = decode_responses(latest_fetches(df))
    assert staged.count() == 3
    rows = sorted(tuple(r) for r in seller_rows(staged).collect())
    assert rows == [(0, "basic", Decimal("0.7312"), d1), (0, "basic", Decimal("0.7312"), d2),
                    (1, "premium", Decimal("1.0000"), d1), (1, "premium", Decimal("1.0000"), d2)]


def test_later_fetch_and_later_element_win_and_scores_round(spark):
    d = dt.datetime(2022, 8, 25)
    first = '[{"seller_id": 5, "status": "basic", "risk_score": 0.1}]'
    second = ('[{"seller_id": 5, "status": "Premium", "risk_score": 0.29726675}, '
              '{"seller_id": 6, "status": "gold", "risk_score": null}, '
              '{"seller_id": 5, "status": "premium", "risk_score": 0.00005}]')
    df = responses(spark, [(d, "f", d + dt.timedelta(hours=3), second), (d, "f", d, first),
                           (d, "f", d + dt.timedelta(hours=3), second)])
    rows = sorted(tuple(r) for r in seller_rows(decode_responses(latest_fetches(df))).collect())
    assert rows == [(5, "premium", Decimal("0.0001"), d), (6, "gold", None, d)]


def test_malformed_body_fails(spark):
    d = dt.datetime(2022, 8, 25)
    # A deliberately truncated body, made up for the test.
    with pytest.raises(Exception):
        decode_responses(responses(spark, [(d, "f", d, '[{"seller_id": 1,]')])).collect()
