"""Site proximity: the groups that sites within a distance of each other chain into.

Sites are first placed in small cells whose diameter is below the distance, so all
sites of one cell are neighbours of each other and belong to one group without
comparing them pairwise; a cell holding a large share of all sites costs no more than
any other. Cells are then compared with each other: a grid join on the cells' centres
finds the cells that could hold a close pair, and bounds on the distance between the
cells' boxes decide most of them outright (every pair close, or no pair close). Only
the remaining borderline cell pairs compare their sites with the haversine distance,
and only the sites whose distance to the other box can be within the distance.

Groups are the connected components of the cell links, found by alternating
large-star and small-star contraction until the links form one star per group.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.session import ensure_checkpoint_dir

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _band_height(distance_km: float) -> float:
    # degrees of latitude covering the distance, with a margin
    return math.degrees(distance_km / EARTH_RADIUS_KM) * 1.01


def _cells_in_band(band: Column, height: float, distance_km: float) -> Column:
    """Number of longitude cells of a band, so that each cell is wide enough."""
    edge = F.least(F.lit(90.0), F.greatest(F.abs(band - 1), F.abs(band + 2)) * F.lit(height))
    half = math.sin(distance_km / (2 * EARTH_RADIUS_KM))
    ratio = F.lit(half) / F.cos(F.radians(edge))
    span = F.when(ratio >= 1, F.lit(360.0)).otherwise(F.degrees(F.asin(ratio)) * 2 * 1.01)
    cells = F.floor(F.lit(360.0) / span).cast("int")
    return F.when(cells < 3, F.lit(1)).otherwise(cells)


def _cell(lon: Column, cells: Column) -> Column:
    return F.pmod(F.floor((lon + F.lit(180.0)) / (F.lit(360.0) / cells)).cast("int"), cells)


def _valid_points(sites: DataFrame) -> DataFrame:
    """``site_id, latitude, longitude`` of sites with a usable position; 180 east is written as 180 west."""
    return sites.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)).select(
        "site_id", "latitude",
        F.when(F.col("longitude") == 180.0, F.lit(-180.0)).otherwise(F.col("longitude")).alias("longitude"))


def neighbour_pairs(points: DataFrame, distance_km: float) -> DataFrame:
    """Pairs ``(a, b)`` with ``a < b`` of points within ``distance_km``.

    ``points``: ``site_id, latitude, longitude``. Latitude is cut into bands at least
    as tall as the distance, and each band into longitude cells at least as wide as
    the distance can span at the band's highest latitude (including the bands either
    side). Two points within the distance then lie in the same or adjacent cells, so
    each point probes only the 3 x 3 cells around it; every candidate is confirmed
    with the haversine distance.
    """
    height = _band_height(distance_km)
    pts = _valid_points(points).withColumn("band", F.floor(F.col("latitude") / height).cast("int"))
    home = pts.withColumn("cell", _cell(F.col("longitude"), _cells_in_band(F.col("band"), height, distance_km)))
    probes = pts.select(
        F.col("site_id").alias("other"), F.col("latitude").alias("olat"), F.col("longitude").alias("olon"),
        F.explode(F.array(*[F.col("band") + d for d in (-1, 0, 1)])).alias("band"))
    n = _cells_in_band(F.col("band"), height, distance_km)
    probes = probes.withColumn("_c", _cell(F.col("olon"), n)).withColumn("_n", n).select(
        "other", "olat", "olon", "band",
        F.explode(F.array_distinct(F.array(*[F.pmod(F.col("_c") + e, F.col("_n")) for e in (-1, 0, 1)]))).alias("cell"))
    cand = home.join(probes, ["band", "cell"], "inner").where(F.col("site_id") < F.col("other"))
    close = haversine_km(F.col("latitude"), F.col("longitude"), F.col("olat"), F.col("olon")) <= distance_km
    return cand.where(close).select(F.col("site_id").alias("a"), F.col("other").alias("b")).distinct()


def _nearest_abs_lat(lo: Column, hi: Column) -> Column:
    """Smallest absolute latitude within ``[lo, hi]``."""
    return F.when((lo <= 0) & (hi >= 0), F.lit(0.0)).otherwise(F.least(F.abs(lo), F.abs(hi)))


def clique_cells(points: DataFrame, distance_km: float) -> DataFrame:
    """Adds ``cell`` (a string key) to valid points: any two points of one cell are within ``distance_km``.

    A cell spans at most half the distance (less a margin) along the meridian and
    along the parallel nearest the equator, so any two of its points are joined by a
    path along a parallel and then a meridian shorter than the distance.
    """
    height = math.degrees(0.99 * distance_km / (2 * EARTH_RADIUS_KM))
    band = F.floor(F.col("latitude") / height)
    near = _nearest_abs_lat(band * height, (band + 1) * height)
    cells = F.greatest(F.lit(1), F.ceil(F.lit(360.0 / height) * F.cos(F.radians(near))).cast("int"))
    col = _cell(F.col("longitude"), cells)
    return _valid_points(points).withColumn("cell", F.concat_ws(":", band.cast("long"), col))


def _box_bounds(a: str, b: str) -> tuple[Column, Column]:
    """Lower and upper bounds in km on the distance between any point of box ``a`` and any of box ``b``.

    Boxes are columns ``{p}lat_lo, {p}lat_hi, {p}lon_lo, {p}lon_hi`` in degrees, with
    longitudes in [-180, 180). The upper bound follows a parallel, then a meridian;
    the lower bound is the larger of the latitude gap and the chord of the longitude
    gap at the highest latitude of the two boxes.
    """
    def c(p: str, name: str) -> Column:
        return F.col(f"{p}{name}")
    lat_gap = F.greatest(F.lit(0.0), c(a, "lat_lo") - c(b, "lat_hi"), c(b, "lat_lo") - c(a, "lat_hi"))
    lat_span = F.greatest(c(a, "lat_hi") - c(b, "lat_lo"), c(b, "lat_hi") - c(a, "lat_lo"))
    lon_raw_gap = F.greatest(F.lit(0.0), c(a, "lon_lo") - c(b, "lon_hi"), c(b, "lon_lo") - c(a, "lon_hi"))
    lon_widest = F.greatest(c(a, "lon_hi") - c(b, "lon_lo"), c(b, "lon_hi") - c(a, "lon_lo"))
    lon_gap = F.least(lon_raw_gap, F.lit(360.0) - lon_widest)
    lon_span = F.least(lon_widest, F.lit(360.0) - lon_raw_gap)
    path_cos = F.least(F.cos(F.radians(_nearest_abs_lat(c(a, "lat_lo"), c(a, "lat_hi")))),
                            F.cos(F.radians(_nearest_abs_lat(c(b, "lat_lo"), c(b, "lat_hi")))))
    upper = F.lit(EARTH_RADIUS_KM) * (path_cos * F.radians(lon_span) + F.radians(lat_span))
    far = F.greatest(F.abs(c(a, "lat_lo")), F.abs(c(a, "lat_hi")), F.abs(c(b, "lat_lo")), F.abs(c(b, "lat_hi")))
    chord = F.cos(F.radians(far)) * F.sin(F.radians(F.least(lon_gap, F.lit(90.0))))
    lower = F.greatest(F.lit(EARTH_RADIUS_KM) * F.radians(lat_gap),
                       F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), chord / 2)))
    return lower, upper


def cell_links(points: DataFrame, distance_km: float) -> tuple[DataFrame, DataFrame]:
    """``(members, links)`` of the clique cells of ``points``.

    ``members``: ``site_id, rep`` with ``rep`` the least site id of the site's cell.
    ``links``: ``a, b`` pairs of cell reps that hold at least one pair of sites within
    ``distance_km``, plus links between the cells of a site listed at several
    positions. Output grows with the number of occupied cells, not of site pairs.
    """
    pts = clique_cells(points, distance_km)
    # the rep of each cell is aggregated on the map side, so a crowded cell is no hot task
    reps = pts.groupBy("cell").agg(F.min("site_id").alias("rep"))
    pts = pts.join(reps, "cell")
    boxes = pts.groupBy("rep").agg(
        F.min("latitude").alias("lat_lo"), F.max("latitude").alias("lat_hi"),
        F.min("longitude").alias("lon_lo"), F.max("longitude").alias("lon_hi"))
    centres = boxes.select(F.col("rep").alias("site_id"),
                           ((F.col("lat_lo") + F.col("lat_hi")) / 2).alias("latitude"),
                           ((F.col("lon_lo") + F.col("lon_hi")) / 2).alias("longitude"))
    # a close pair of sites has cell centres within three times the distance
    near = neighbour_pairs(centres, 3 * distance_km)

    def box(prefix: str) -> DataFrame:
        return boxes.select(F.col("rep").alias(prefix), *[F.col(k).alias(f"{prefix}{k}")
                                                          for k in ("lat_lo", "lat_hi", "lon_lo", "lon_hi")])
    lower, upper = _box_bounds("a", "b")
    judged = (near.join(box("a"), "a").join(box("b"), "b")
              .select("a", "b", "blat_lo", "blat_hi", "blon_lo", "blon_hi",
                      lower.alias("lower"), upper.alias("upper"))
              .where(F.col("lower") <= 1.001 * distance_km))
    sure = judged.where(F.col("upper") <= 0.999 * distance_km).select("a", "b")
    border = judged.where(F.col("upper") > 0.999 * distance_km).drop("lower", "upper")

    # borderline cells: only sites of a that can reach b's box meet b's sites
    site_box = pts.select(F.col("rep").alias("a"), F.col("site_id").alias("sa"), F.col("latitude").alias("plat"),
                          F.col("longitude").alias("plon"),
                          F.col("latitude").alias("plat_lo"), F.col("latitude").alias("plat_hi"),
                          F.col("longitude").alias("plon_lo"), F.col("longitude").alias("plon_hi"))
    p_lower, _ = _box_bounds("p", "b")
    reaching = site_box.join(border, "a").where(p_lower <= 1.001 * distance_km).select("a", "b", "plat", "plon")
    others = pts.select(F.col("rep").alias("b"), F.col("latitude").alias("qlat"), F.col("longitude").alias("qlon"))
    close = haversine_km(F.col("plat"), F.col("plon"), F.col("qlat"), F.col("qlon")) <= distance_km
    confirmed = reaching.join(others, "b").where(close).select("a", "b").distinct()

    members = pts.groupBy("site_id").agg(F.min("rep").alias("rep"))
    several = (pts.select("site_id", F.col("rep").alias("b")).join(members.withColumnRenamed("rep", "a"), "site_id")
               .where(F.col("a") != F.col("b")).select("a", "b"))
    return members, sure.unionByName(confirmed).unionByName(several)


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as distinct ``(a, b)`` with ``a < b``, self loops dropped."""
    return (edges.where(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, label)`` with label = least node id of the node's component.

    ``nodes``: column ``node``; ``edges``: columns ``a``, ``b`` (undirected). The
    graph is contracted by alternating large-star and small-star steps until the
    edges stop changing; it then consists of stars centred on each component's least
    node. Large-star links every neighbour larger than a node to the least node of
    its neighbourhood; small-star links a node and its smaller neighbours to the
    least of them. Each step is one aggregation and one join, the edge count never
    grows, and the rounds run until nothing changes (no cap), which takes a number
    of rounds logarithmic in practice even along long chains. Edges are
    checkpointed each round to cut the lineage.
    """
    current = _canonical(edges).checkpoint()
    while True:
        both = _both_ways(current)
        least_near = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
        large = _canonical(both.where(F.col("v") > F.col("u")).join(least_near, "u")
                           .select(F.col("v").alias("a"), F.col("m").alias("b")))
        lower = _both_ways(large).where(F.col("v") < F.col("u"))
        least_lower = lower.groupBy("u").agg(F.min("v").alias("m"))
        small = _canonical(lower.join(least_lower, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
                           .unionByName(least_lower.select(F.col("u").alias("a"), F.col("m").alias("b"))))
        small = small.checkpoint()
        moved = small.join(current, ["a", "b"], "left_anti").unionByName(current.join(small, ["a", "b"], "left_anti"))
        current = small
        if moved.isEmpty():
            break
    centre = _both_ways(current).groupBy("u").agg(F.min("v").alias("m"))
    return (nodes.select("node").join(centre.withColumnRenamed("u", "node"), "node", "left")
            .select("node", F.least(F.coalesce("m", "node"), F.col("node")).cast(T.LongType()).alias("label")))


def proximity_groups(sites: DataFrame, distance_km: float = 25.0) -> DataFrame:
    """One row per site: ``group_id`` (least site id in its group) and ``group_size``.

    Components are found over the clique cells (one node per occupied cell); each
    site takes its cell's label, and a site without a usable position is a group
    of one.
    """
    ensure_checkpoint_dir(sites.sparkSession)
    members, links = cell_links(sites, distance_km)
    nodes = members.select(F.col("rep").alias("node")).distinct()
    labels = connected_components(nodes, links)
    everyone = sites.select("site_id").distinct()
    placed = (everyone.join(members, "site_id", "left")
              .join(labels.withColumnRenamed("node", "rep"), "rep", "left")
              .select("site_id", F.coalesce("label", "site_id").cast(T.LongType()).alias("group_id")))
    sizes = placed.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return placed.join(sizes, "group_id").select("site_id", "group_id", "group_size")
