import datetime as dt
import os
import random

import pytest

from estatelake.plans.history import ListingHistory, measure_daily_supply, track_listing_history

DAY = dt.timedelta(days=1)


def periods_by_hand(runs, sightings):
    """Walk through the runs of every catalog, listing by listing."""
    catalogs, shown = {}, {}
    for r in runs:
        catalogs.setdefault(r["catalog_id"], []).append(r)
    for s in sorted(sightings, key=lambda s: s["sighting_id"]):
        if s["listing_id"] is not None:
            shown.setdefault(s["run_id"], {})[s["listing_id"]] = s["price"]
    out = []
    for catalog, own in catalogs.items():
        own.sort(key=lambda r: (r["started_at"], r["run_id"]))
        for listing in {x for r in own for x in shown.get(r["run_id"], {})}:
            current, version = None, 0
            for r in own:
                here = shown.get(r["run_id"], {})
                if listing in here:
                    if current and current[5] != here[listing]:
                        out.append((*current[:4], r["started_at"], current[5], "price"))
                        current = None
                    if not current:
                        version += 1
                        current = (catalog, listing, version, r["started_at"], None, here[listing])
                elif r["complete"] and current:
                    out.append((*current[:4], r["started_at"], current[5], "away"))
                    current = None
            if current:
                out.append((*current, None))
    return out


def supply_by_hand(periods, catalogs, runs):
    places = {c["catalog_id"]: c["location"] for c in catalogs}
    days = [r["started_at"].date() for r in runs]
    midnight = lambda day: dt.datetime.combine(day, dt.time())
    out, day = {}, min(days)
    while day <= max(days):
        for location in set(places.values()):
            own = [p for p in periods if places.get(p[0]) == location]
            open_ = [p for p in own if p[3] < midnight(day + DAY) and (p[4] is None or p[4] >= midnight(day + DAY))]
            prices = [p[5] for p in open_ if p[5] is not None]
            out[day, location] = (len(open_), pytest.approx(sum(prices) / len(prices)) if prices else None,
                                  sum(p[2] == 1 and p[3].date() == day for p in own), sum(p[6] == "away" and p[4].date() == day for p in own))
        day += DAY
    return out


def rows(df):
    return [r.asDict() for r in df.collect()]


def order(p):
    return p[:3]


def test_jobs_equal_walking_through_runs(spark, data_root):
    for folder in ("sf0.001", "odd"):
        path = os.path.join(data_root, folder)
        catalogs, runs, sightings = (rows(spark.read.parquet(f"{path}/{t}.parquet")) for t in ("catalogs", "crawl_runs", "listing_sightings"))
        expected = periods_by_hand(runs, sightings)
        got = [tuple(r) for r in track_listing_history(spark, path).collect()]
        assert sorted(got, key=order) == sorted(expected, key=order) and {p[6] for p in got} == {"price", "away", None}
        supply = measure_daily_supply(spark, path).collect()
        assert {(r.day, r.location): tuple(r)[2:] for r in supply} == supply_by_hand(expected, catalogs, runs)


def test_merges_in_any_order_and_twice(spark, tmp_path):
    rng = random.Random(3)
    start = dt.datetime(2026, 1, 1)
    runs = [(i, i % 3, start + dt.timedelta(hours=rng.randrange(2000)), rng.random() < 0.7) for i in range(40)]
    seen = [(i, rng.choice([*range(42), 1]), rng.choice([1, 2, 3, 4, None]), rng.choice([100, 100, 120, None])) for i in range(200)]
    run_schema, seen_schema = "run_id long, catalog_id long, started_at timestamp, complete boolean", "sighting_id long, run_id long, listing_id long, price long"
    expected = sorted(periods_by_hand([dict(zip(("run_id", "catalog_id", "started_at", "complete"), r)) for r in runs],
                                      [dict(zip(("sighting_id", "run_id", "listing_id", "price"), s)) for s in seen]), key=order)
    history = ListingHistory(spark, str(tmp_path / "h"))
    frame = lambda some, schema: spark.createDataFrame(some, schema)
    late = [s for s in seen if s[0] % 4 == 0]       # sightings stored long after their run
    for part in (2, 0, 1, 1):
        own = [r for r in runs if r[0] % 3 == part]
        ids = {r[0] for r in own}
        history.merge(frame(own, run_schema), frame([s for s in seen if s[1] in ids and s not in late], seen_schema))
    assert sorted((tuple(p) for p in history.periods().collect()), key=order) != expected
    history.merge(frame([], run_schema), frame(late, seen_schema))
    assert sorted((tuple(p) for p in history.periods().collect()), key=order) == expected
