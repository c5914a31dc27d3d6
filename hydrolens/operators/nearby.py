"""Compare samples with those taken close by at about the same time."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolens.operators.models import EARTH_RADIUS_M, _unit_vector, haversine_m
from hydrolens.session import saved

POINT = ["latitude", "longitude"]


def near_points(points: DataFrame, radius_m: float) -> DataFrame:
    """Ordered pairs of different points (latitude, longitude, lat2, lon2) at most ``radius_m`` apart.

    Points fall into cells of a 3-D grid with the radius as edge, so only the
    27 cells around a point are looked at.
    """
    edge = 2 * math.sin(radius_m / (2 * EARTH_RADIUS_M)) * 1.0001
    cell = [F.floor(a / edge) for a in _unit_vector(F.col("latitude"), F.col("longitude"))]
    around = [F.explode(F.sequence(c - 1, c + 1)) for c in cell]
    probes = points.select(*POINT)
    for i, steps in enumerate(around):
        probes = probes.select("*", steps.alias(f"cell{i}"))
    targets = points.select(F.col("latitude").alias("lat2"), F.col("longitude").alias("lon2"),
                            *[c.alias(f"cell{i}") for i, c in enumerate(cell)])
    apart = (F.col("latitude") != F.col("lat2")) | (F.col("longitude") != F.col("lon2"))
    near = haversine_m(F.col("latitude"), F.col("longitude"), F.col("lat2"), F.col("lon2")) <= F.lit(radius_m)
    return probes.join(targets, ["cell0", "cell1", "cell2"]).where(apart & near).select(*POINT, "lat2", "lon2")


#: A stretch of a place's time line is this many times as long as the window before and after a sample.
STRETCH = 30
#: Rows that are worked on together, if no single stretch holds more.
BLOCK = 400_000
#: What a row does at a place: count for others, count for its own site's point, or also ask for its neighbours.
VISITS, BELONGS, ASKS = 0, 1, 2
NEIGHBOURS = "coleta_id bigint, temp_agua_c double, vizinhas bigint, mediana_vizinhas double"


def _meeting_places(sites: DataFrame, radius_m: float) -> DataFrame:
    """Where each site's samples count (local_id, lugar, propria): at its own point and at those nearby.

    A point is named by its smallest site.  Points where no two sites meet are left out.
    """
    points = saved(sites.groupBy(*POINT).agg(F.min("local_id").alias("lugar"), F.count(F.lit(1)).alias("n")), "points")
    near = saved(near_points(points, radius_m).join(points.select(*POINT, "lugar"), POINT), "near-points")
    own = points.where("n > 1").select("lugar", *POINT).unionByName(near.select("lugar", *POINT)).distinct()
    places = own.withColumn("propria", F.lit(True)).unionByName(near.select(
        "lugar", F.col("lat2").alias("latitude"), F.col("lon2").alias("longitude"), F.lit(False).alias("propria")))
    return saved(sites.join(places, POINT).select("local_id", "lugar", "propria"), "meeting-places")


def _ranked(values: np.ndarray, taken: list[np.ndarray], left_out: list[np.ndarray], rank: np.ndarray) -> np.ndarray:
    """For each question, the value at ``rank`` (from 0) among those in one range of ``values`` but not in another.

    ``values`` are small whole numbers, and a range is its start and end.  Bit by
    bit from the highest, values are split into those without and with the bit,
    and each range follows the side that holds its answer.  So the work doesn't
    depend on how long the ranges are.
    """
    found, bounds = np.zeros(len(rank), dtype=np.int64), [*taken, *left_out]
    for bit in reversed(range(int(values.max()).bit_length())):
        low = (values >> bit) & 1 == 0
        before = np.concatenate([[0], np.cumsum(low)])
        lows = [before[b] for b in bounds]
        n = (lows[1] - lows[0]) - (lows[3] - lows[2])
        high = rank >= n
        rank = np.where(high, rank - n, rank)
        found |= high.astype(np.int64) << bit
        bounds = [np.where(high, before[-1] + b - x, x) for b, x in zip(bounds, lows)]
        values = np.concatenate([values[low], values[~low]])
    return found


def _medians(rows: pd.DataFrame, span: int) -> pd.DataFrame:
    """Number and median of the neighbours of every row that asks; whole stretches, one after another."""
    role = rows["papel"].to_numpy()
    asked, own = np.flatnonzero(role == ASKS), np.flatnonzero(role != VISITS)
    place, stretch = rows["lugar"].to_numpy(), rows["trecho"].to_numpy()
    group = np.concatenate([[0], np.cumsum((place[1:] != place[:-1]) | (stretch[1:] != stretch[:-1]))])
    time = rows["data_hora"].to_numpy().astype("datetime64[us]").astype(np.int64)
    times, moment = np.unique(time, return_inverse=True)
    temperatures, value = np.unique(rows["temp_agua_c"].to_numpy(), return_inverse=True)
    edges = np.searchsorted(times, time[asked] - span), np.searchsorted(times, time[asked] + span, "right")
    # a site has one point, so among its own rows site and stretch tell the group
    site = np.unique(rows["local_id"].to_numpy()[own], return_inverse=True)[1] * (group[-1] + 1) + group[own]
    site_group = np.zeros(len(rows), dtype=np.int64)
    site_group[own] = np.unique(site, return_inverse=True)[1]
    ordered, ranges = [], []
    for members, groups in ((np.arange(len(rows)), group), (own, site_group)):
        keys = groups[members] * (len(times) + 1) + moment[members]
        order, start = np.argsort(keys, kind="stable"), groups[asked] * (len(times) + 1)
        keys = keys[order]
        ranges.append([np.searchsorted(keys, start + edge) + sum(map(len, ordered)) for edge in edges])
        ordered.append(value[members][order])
    n = (ranges[0][1] - ranges[0][0]) - (ranges[1][1] - ranges[1][0])
    some = n > 0
    asked, n, (around, same) = asked[some], n[some], [[edge[some] for edge in r] for r in ranges]
    middle = temperatures[_ranked(np.concatenate(ordered), *[[np.tile(edge, 2) for edge in r] for r in (around, same)],
                                  np.concatenate([(n - 1) // 2, n // 2]))].reshape(2, -1)
    return pd.DataFrame({"coleta_id": rows["coleta_id"].to_numpy()[asked], "temp_agua_c": rows["temp_agua_c"].to_numpy()[asked],
                         "vizinhas": n, "mediana_vizinhas": 0.5 * middle[0] + 0.5 * middle[1]})


def _stretch_medians(span: int):
    def run(batches):
        held, size, limit = [], 0, BLOCK
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size < limit:
                continue
            rows = pd.concat(held, ignore_index=True)
            open_ = ((rows["lugar"] == rows["lugar"].iat[-1]) & (rows["trecho"] == rows["trecho"].iat[-1])).to_numpy()
            if not open_.all():
                yield _medians(rows[~open_], span)
            held, size = [rows[open_]], int(open_.sum())
            limit = max(BLOCK, 2 * size)
        if size:
            yield _medians(pd.concat(held, ignore_index=True), span)
    return run


def neighbour_temperatures(samples: DataFrame, locais: DataFrame, radius_m: float = 100.0, hours: int = 24) -> DataFrame:
    """Each sample's water temperature beside the median of its neighbours.

    Neighbours are samples of other sites at most ``radius_m`` away and taken
    at most ``hours`` earlier or later.  Samples without a time, a temperature
    or a site with both coordinates take no part, and those without neighbours
    have no row.

    Samples don't meet one by one.  Each goes to its own point and to those
    nearby, whose time lines are cut into stretches that overlap by the window.
    In a stretch the median of any window is looked up among the ordered
    temperatures, less the site's own, however many samples the window holds.
    """
    sites = locais.where("latitude IS NOT NULL AND longitude IS NOT NULL").select("local_id", *POINT)
    rows = samples.where("data_hora IS NOT NULL AND temp_agua_c IS NOT NULL").select(
        "coleta_id", "local_id", "data_hora", "temp_agua_c")
    span, days = F.make_dt_interval(hours=F.lit(hours)), STRETCH * max(1, math.ceil(hours / 24))

    def stretch(time):
        return F.floor(F.unix_date(F.to_date(time)) / days)

    time = F.col("data_hora")
    placed = rows.join(_meeting_places(sites, radius_m), "local_id").withColumn(
        "trecho", F.explode(F.sequence(stretch(time - span), stretch(time + span))))
    # a sample asks once: at its own point, in the stretch of its own time; ids that play no part are left out
    role = F.when(~F.col("propria"), VISITS).when(F.col("trecho") != stretch(time), BELONGS).otherwise(ASKS)
    medians = (placed.withColumn("papel", role)
               .select("lugar", "trecho", "papel", "data_hora", "temp_agua_c",
                       F.when(F.col("papel") != VISITS, F.col("local_id")).otherwise(0).alias("local_id"),
                       F.when(F.col("papel") == ASKS, F.col("coleta_id")).otherwise(0).alias("coleta_id"))
               .repartition("lugar", "trecho").sortWithinPartitions("lugar", "trecho")
               .mapInPandas(_stretch_medians(hours * 3_600_000_000), NEIGHBOURS))
    return medians.withColumn("diferenca", F.col("temp_agua_c") - F.col("mediana_vizinhas"))
