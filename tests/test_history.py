"""Review history and daily sentiment: edits, late arrivals and repeated runs. All feeds are made up."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from reviewlens.plans import history as H
from reviewlens.sources.feed import FEED_SCHEMA, parse_feed

START = dt.datetime(2025, 1, 1)


def arrivals(*records):
    """Feed rows for ``(feed_seq, review_id, day, text, business)``."""
    rows = []
    for seq, review, day, text, business in records:
        data = {"review_id": review, "text": text, "business_id": business, "label": 4, "mode": "train"}
        if day is not None:
            data["posted_at"] = (START + dt.timedelta(days=day)).isoformat() + "Z"
        rows.append((seq, json.dumps(data), START, "inbox"))
    return rows


FEED = arrivals(
    (1, "r1", 5, "bad food", "b1"),
    (2, "r2", 1, "good soup", "b1"),
    (3, "r1", 2, "good food", "b1"),  # the original arrives after its edit
    (4, "r1", 5, "bad bad food", "b1"),  # the same version again
    (5, "r3", None, "good", "b2"),
    (6, "r3", 3, "good good", "b2"),
    (7, None, 3, "good", "b2"),
    (8, "r4", 1, "...", "b2"),
    (9, "r5", 1, "bad", None),
    (10, "r2", 1, "bad soup", "b1"),
) + [(11, "[]", START, "inbox")]


def day(n):
    return START + dt.timedelta(days=n)


def test_history_does_not_depend_on_the_order_of_arrival(spark, tmp_path):
    want = {
        (3, day(2), day(5)), (4, day(5), None), (10, day(1), None), (5, None, day(3)), (6, day(3), None), (8, day(1), None), (9, day(1), None),
    }
    for name, parts in {"once": [FEED], "twice": [FEED, FEED], "backwards": [FEED[6:], FEED[3:6], FEED[:3]]}.items():
        for part in parts:
            table = H.update_history(spark, parse_feed(spark.createDataFrame(part, FEED_SCHEMA)), str(tmp_path / name))
        assert Counter((r.feed_seq, r.valid_from, r.valid_to) for r in table.collect()) == Counter(want)
    then = {r.review_id: r.feed_seq for r in H.reviews_as_of(table, day(2)).collect()}
    assert then == {"r1": 3, "r2": 10, "r3": 5, "r4": 8, "r5": 9}
