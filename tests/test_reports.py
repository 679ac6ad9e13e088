"""Reports of ingest runs: exact counts on hand-built responses, consistency on larger tables."""

import datetime
import glob
import json
import os

import pytest

from slabstat.plans import ingest
from slabstat.sources.tables import RESPONSES, SCHEMAS
from slabstat.store import shared_root
from tests.test_trends import table


def response(seq, feed, run, key, data, status=200, page=None, **more):
    """A made-up response."""
    return {"seq": seq, "feed": feed, "run_id": run, "request_key": key, "page": page, "status": status,
            "fetched_at": datetime.datetime(2025, 6, 30), "body": json.dumps({"data": data, **more})}


RESPONSES_OF_RUNS = [
    # One watched set read with two cards and one without id, another that failed, and one that nobody watches.
    response(1, "catalog", "c1", "s1", [{"id": "a", "tcgplayer": {"prices": {"normal": {"market": 1}}}}, {"id": "b"}, {"name": "no id"}], page=1),
    response(2, "catalog", "c1", "s2", None, status=500, page=1),
    response(3, "catalog", "c1", "other", None, status=500, page=1),
    response(4, "sets", "g1", "Set", [{"id": 1, "ebay": {"salesByGrade": {"psa9": {}}}}, {"id": 2}, {"name": "no id"}], page=1),
    # Requests for planned terms only count for card interest: one brought data for one of two terms, one failed.
    response(5, "interest", "i1", "red card,blue card", [{"date": "2025-06-01", "red card": 5}]),
    response(6, "interest", "i1", "green card", None, status=429),
    response(7, "interest", "i1", "red card,unplanned", [{"date": "2025-06-01", "red card": 5, "unplanned": 1}]),
]


@pytest.fixture(scope="module")
def small_store(spark, tmp_path_factory):
    """Stored tables of three best sellers and two watched sets, with the responses above."""
    folder = tmp_path_factory.mktemp("stored")
    day = datetime.date(2025, 6, 30)
    names = {"1": "Red Card", "2": "Blue Card", "3": "Green Card"}
    rows = {
        "watch_sets": [{"id": 1, "set_id": "s1", "active": True}, {"id": 2, "set_id": "s2", "active": True}, {"id": 3, "set_id": "other"}],
        "graded_cards": [{"tcgplayer_id": i, "name": name} for i, name in names.items()],
        "grade_snapshots": [{"tcgplayer_id": i, "captured_on": day, "grade": "psa9", "sales_count": 5} for i in names],
    }
    for name in SCHEMAS:
        if name != "responses":
            table(spark, name, rows.get(name, [])).write.parquet(str(folder / f"{name}.parquet"))
    spark.createDataFrame(RESPONSES_OF_RUNS, RESPONSES).write.parquet(str(folder / "responses.parquet"))
    return str(folder)


def test_run_report_counts(spark, small_store):
    got = {r.feed: tuple(r)[2:] for r in ingest.ingest_run_report(spark, small_store).collect()}
    # items, stored, failed, with grades, bad cards, bad responses, run failed
    assert got == {
        "catalog": (2, 2, 1, 0, 1, 1, False),
        "sets": (1, 2, 1, 1, 1, 0, False),
        "card_interest": (3, 1, 2, 0, 0, 1, False),
    }


@pytest.mark.parametrize(
    ("job", "folder", "expected"),
    [
        ("ingest_catalog_prices", "catalog-crawl", [("c1", "s1", 1, 2, 1, 1, 0, True), ("c1", "s2", 0, 0, 0, 0, 1, False)]),
        ("ingest_card_interest", "card-interest", [("i1", 2, 1, 3, 1, False)]),
    ],
)
def test_ingests_write_their_report(spark, small_store, job, folder, expected):
    pattern = os.path.join(shared_root(spark).removeprefix("file:"), "slabstat", f"{folder}-*", "ingest_report")
    before = set(glob.glob(pattern))
    getattr(ingest, job)(spark, small_store)
    (written,) = set(glob.glob(pattern)) - before
    assert sorted(map(tuple, spark.read.parquet(written).collect())) == expected


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_run_report_counts_add_up(spark, request, which):
    path = request.getfixturevalue(which)
    rows = ingest.ingest_run_report(spark, path).collect()
    assert rows
    feeds = {r.feed for r in rows}
    assert {"catalog", "sets", "watch", "search", "movers", "interest", "card_interest"} >= feeds
    for r in rows:
        assert min(r.items, r.stored, r.failed, r.with_grades, r.bad_responses) >= 0
        if r.feed in ("watch", "movers", "interest"):
            assert r.stored + r.failed == r.items, r
        if r.feed == "catalog":
            assert r.failed <= r.items and r.run_failed == (r.failed == r.items), r
        else:
            assert r.run_failed == (r.stored == 0), r
        assert r.with_grades <= r.stored or r.feed == "catalog", r
    keys = [(r.feed, r.run_id) for r in rows]
    assert len(keys) == len(set(keys))
