"""Feed parsing, quarantine, validation and the latest-version merge laws.

The JSON records below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from reviewlens.sources.feed import FEED_SCHEMA, parse_feed, quarantine_feed, validate_feed

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

RAW = [
    (1, '{"review_id": "r1", "label": 4, "text": "Great food", "business_id": "B1", "posted_at": "2025-01-01T00:00:01Z", "mode": "train"}'),
    (2, '{"review_id": "r2", "label": "0", "text": "caf\\u00e9 \\u2019ok", "posted_at": "2025-01-01T00:00:02.5Z", "mode": "test", "useful": 3}'),
    (3, '{"review_id": "r3", "label": null, "text": 7, "mode": "predict"}'),
    (4, '{"review_id": 5, "label": "x", "Text": "wrong case"}'),
    (5, "{}"),
    (6, "[]"),
    (7, "null"),
    (8, ""),
    (9, '{"review_id": "r1", "label": 4, "text": "trunc'),
    (10, '"just a string"'),
    (11, '{"review_id": "r1", "label": 4, "text": "Great food", "business_id": "B1", "posted_at": "2025-01-01T00:00:01Z", "mode": "train"}'),
    (12, '{"label": 9, "text": "no id"}'),
    (13, '{"review_id": "r4", "label": 99999999999, "text": "huge label", "mode": "test"}'),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [(seq, data, T0 + dt.timedelta(seconds=seq), "inbox/day=000/batch-0000.json") for seq, data in RAW]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_parse_fields(raw):
    got = {r.feed_seq: r for r in parse_feed(raw).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 11, 12, 13}
    assert got[13].label is None  # does not fit an integer
    assert (got[1].review_id, got[1].label, got[1].text, got[1].mode) == ("r1", 4, "Great food", "train")
    assert got[2].label == 0 and got[2].text == "café ’ok" and got[2].business_id is None
    assert got[2].posted_at.replace(tzinfo=None) == dt.datetime(2025, 1, 1, 0, 0, 2, 500000)
    assert got[3].label is None and got[3].text is None and got[3].mode == "predict"
    assert got[4].review_id is None and got[4].label is None and got[4].text is None
    assert all(v is None for k, v in got[5].asDict().items() if k not in ("feed_seq", "received_at", "source"))


def test_quarantine_reasons_and_no_row_lost(raw):
    q = {r.feed_seq: r.reason for r in quarantine_feed(raw).collect()}
    assert q == {6: "not_object", 7: "not_object", 8: "invalid_json", 9: "invalid_json", 10: "not_object"}
    parsed = {r.feed_seq for r in parse_feed(raw).select("feed_seq").collect()}
    assert parsed.isdisjoint(q) and parsed | set(q) == {seq for seq, _ in RAW}


def test_validation_counts(raw):
    got = {r.issue: r.n for r in validate_feed(raw).collect()}
    assert got == {
        "invalid_json": 2,
        "not_object": 3,
        "label_missing": 2,  # null label (3) and no label field ({})
        "label_as_text": 2,  # "0" and "x"
        "label_out_of_range": 3,  # "x" is no integer, 9 and 99999999999 are outside 0..4
        "text_missing": 3,  # 7 is a number, Text is another field, {} has none
        "review_id_missing": 3,
        "mode_other": 4,  # predict (3), and no mode field (4, {}, 12)
        "redelivered": 1,
    }


def random_versions(seed, n=200):
    rnd = random.Random(seed)
    rows = []
    for seq in range(n):
        posted = None if rnd.random() < 0.1 else T0 + dt.timedelta(hours=rnd.randrange(50))
        rows.append((f"r{rnd.randrange(40)}", seq, rnd.choice([0, 4, None]), f"text {seq}", "B1", posted, rnd.choice(["train", "test"])))
    return rows


def brute_latest(rows):
    best = {}
    for r in rows:
        key = ((r[5] is not None), r[5] or T0, r[1])
        if r[0] not in best or key > best[r[0]][0]:
            best[r[0]] = (key, r)
    return sorted(r for _, r in best.values())


def as_rows(df):
    return sorted(tuple(x.replace(tzinfo=dt.timezone.utc) if isinstance(x, dt.datetime) and x.tzinfo is None else x
                        for x in r) for r in df.collect())
