"""Anomaly rules, solar day bounds and proximity groups on made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from feedlake.operators import geo, models

T = dt.datetime


def test_solar_bounds_phoenix(spark):
    df = spark.createDataFrame([(dt.date(2025, 10, 10), 33.45, -112.07, "America/Phoenix")],
                               "day date, lat double, lon double, tz string")
    rise, set_ = models.solar_day_bounds(F.col("day"), F.col("lat"), F.col("lon"), F.col("tz"))
    r = df.select(rise.alias("r"), set_.alias("s")).first()
    assert T(2025, 10, 10, 6, 15) <= r.r <= T(2025, 10, 10, 7, 10)
    assert T(2025, 10, 10, 17, 55) <= r.s <= T(2025, 10, 10, 18, 45)


def test_anomaly_rules(spark):
    # made-up readings of a 10 kW site: a negative value, output at 02:00, a spike, too much
    sites = spark.createDataFrame([(1, 10.0, 33.45, -112.07, "America/Phoenix")],
                                  "site_id bigint, capacity_kw double, latitude double, longitude double, timezone string")
    day = T(2025, 10, 10)
    vals = {dt.timedelta(hours=2): 50.0, dt.timedelta(hours=12): 600.0, dt.timedelta(hours=12, minutes=15): 2500.0,
            dt.timedelta(hours=12, minutes=30): 610.0, dt.timedelta(hours=13): 4000.0,
            dt.timedelta(hours=13, minutes=15): 3900.0, dt.timedelta(hours=13, minutes=30): 3950.0,
            dt.timedelta(hours=14): -5.0, dt.timedelta(hours=14, minutes=15): 700.0}
    E = spark.createDataFrame([(1, day + k, v) for k, v in vals.items()],
                              "site_id bigint, reading_time timestamp_ntz, value double")
    got = {(r.reading_time - day, r.reason) for r in models.anomaly_flags(E, sites).collect()}
    assert got == {(dt.timedelta(hours=2), "night_output"), (dt.timedelta(hours=12, minutes=15), "spike"),
                   (dt.timedelta(hours=13), "over_capacity"), (dt.timedelta(hours=13, minutes=15), "over_capacity"),
                   (dt.timedelta(hours=13, minutes=30), "over_capacity"), (dt.timedelta(hours=14), "negative")}


def test_proximity_groups_chain_and_edges(spark):
    # made-up positions: a chain of three 20 km steps, a pair across the date line,
    # a pair near the pole 100 km apart in longitude terms, and a site with a bad position
    rows = [(1, 0.0, 10.0), (2, 0.18, 10.0), (3, 0.36, 10.0), (4, 1.0, 10.0),
            (5, 10.0, 179.95), (6, 10.0, -179.95), (7, 89.9, 0.0), (8, 89.9, 100.0), (9, 95.0, 0.0)]
    sites = spark.createDataFrame(rows, "site_id bigint, latitude double, longitude double")
    got = {r.site_id: (r.group_id, r.group_size) for r in geo.proximity_groups(sites, 25.0).collect()}
    assert got[1] == got[2] == got[3] == (1, 3)
    assert got[4] == (4, 1)
    assert got[5] == got[6] == (5, 2)
    assert got[7] == got[8] == (7, 2)
    assert got[9] == (9, 1)


def _brute_groups(rows, distance_km):
    """Groups by comparing every pair of positions and merging with union-find."""
    import math
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def dist(p, q):
        p1, p2 = math.radians(p[1]), math.radians(q[1])
        a = (math.sin((p2 - p1) / 2) ** 2
             + math.cos(p1) * math.cos(p2) * math.sin(math.radians(q[2] - p[2]) / 2) ** 2)
        return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(a)))

    ok = [r for r in rows if r[1] is not None and r[2] is not None and -90 <= r[1] <= 90 and -180 <= r[2] <= 180]
    for i, p in enumerate(ok):
        for q in ok[i + 1:]:
            if dist(p, q) <= distance_km:
                a, b = find(p[0]), find(q[0])
                parent[max(a, b)] = min(a, b)
    members = {}
    for r in rows:
        members.setdefault(find(r[0]), set()).add(r[0])
    return {s: (min(m), len(m)) for m in members.values() for s in m}


def test_proximity_groups_match_all_pairs(spark):
    import random
    rnd = random.Random(7)
    # made-up positions: a crowded spot, sites strewn over a region, a date-line strip,
    # a polar cap, repeated positions and sites without a usable position
    rows, sid = [], 1
    for _ in range(120):
        rows.append((sid, 33.4 + rnd.uniform(-0.05, 0.05), -112.0 + rnd.uniform(-0.05, 0.05))); sid += 1
    for _ in range(150):
        rows.append((sid, 30 + rnd.uniform(0, 4), -115 + rnd.uniform(0, 6))); sid += 1
    for _ in range(40):
        rows.append((sid, rnd.uniform(-1, 1), rnd.choice([1, -1]) * rnd.uniform(179.7, 180))); sid += 1
    for _ in range(40):
        rows.append((sid, rnd.uniform(89.5, 90), rnd.uniform(-180, 180))); sid += 1
    for _ in range(10):
        rows.append((sid, 45.0, 7.0)); sid += 1
    rows += [(sid, None, 10.0), (sid + 1, 91.0, 0.0), (sid + 2, 10.0, 181.0)]
    sites = spark.createDataFrame(rows, "site_id bigint, latitude double, longitude double")
    got = {r.site_id: (r.group_id, r.group_size) for r in geo.proximity_groups(sites, 25.0).collect()}
    assert got == _brute_groups(rows, 25.0)


def test_proximity_groups_long_chain(spark):
    import random
    # made-up positions: 400 sites 20 km apart along a meridian, ids in shuffled order,
    # so the group forms only through a chain of 399 neighbour links
    ids = list(range(1, 401))
    random.Random(3).shuffle(ids)
    step = 20.0 / 6371.0 * 180.0 / 3.141592653589793
    rows = [(ids[k], -30.0 + k * step, 150.0) for k in range(400)]
    sites = spark.createDataFrame(rows, "site_id bigint, latitude double, longitude double")
    got = {(r.group_id, r.group_size) for r in geo.proximity_groups(sites, 25.0).collect()}
    assert got == {(1, 400)}
