"""Seller feeds fetched by executors from URLs, and saved responses read whole."""

import json

from vitrine.plans.sellers import decode_responses
from vitrine.sources.http_feeds import fetch_feeds, read_saved_responses

# Made-up feed bodies for the test.
BODIES = {
    "feed-a": [{"seller_id": 1, "status": "basic", "risk_score": 0.25}],
    "feed-b": [],
}


def test_fetch_from_file_urls_and_read_saved(spark, tmp_path):
    entries = []
    for feed, body in BODIES.items():
        path = tmp_path / f"{feed}.json"
        path.write_text(json.dumps(body, indent=2))
        entries.append([feed, path.as_uri(), "2022-08-25 00:00:00"])
    fetched = {r.feed: r for r in fetch_feeds(spark, entries, api_key="made-up-key").collect()}
    assert set(fetched) == set(BODIES)
    assert all(r.status == 200 for r in fetched.values())
    assert json.loads(fetched["feed-a"].body) == BODIES["feed-a"]
    saved = read_saved_responses(spark, str(tmp_path))
    assert saved.count() == 2
    decoded = decode_responses(fetch_feeds(spark, entries))
    assert sorted(len(r.seller_info) for r in decoded.collect()) == [0, 1]
