"""Learned rules and models: pH-class thresholds, dew-point fit, site clusters,
regions, temperature forecasts and anomaly scores.

Every model is fitted from aggregates computed on the cluster (sufficient
statistics, per-value class counts, weekly means, a spatial self-join
restricted to neighbouring grid cells); only those small aggregates or
fitted parameters reach the driver.
"""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolens.functions.categories import site_category
from hydrolens.functions.classify import PH_CLASSES
from hydrolens.operators.components import connected_components
from hydrolens.operators.ordering import number_bucket, previous_max, running_sums
from hydrolens.operators.quality import _folded_udf, folded_form
from hydrolens.session import saved

ACID, NEUTRAL, BASIC = PH_CLASSES


# --- pH-class thresholds ---------------------------------------------------

def ph_class_thresholds(coletas: DataFrame) -> DataFrame:
    """Thresholds ``a <= b`` that best reproduce the stored pH class.

    A row is predicted acid below ``a``, basic above ``b`` and neutral in
    between.  With ``f(a) = acid rows below a - neutral rows below a`` and
    ``g(b) = neutral rows up to b + basic rows above b``, the number of
    correct predictions is ``f(a) + g(b)``; the best ``a`` for each ``b`` is
    a running maximum of ``f``.  Candidates are the distinct training pH
    values, counted per class by a distributed aggregation; the running sums
    and the running maximum work bucket by bucket, so no task
    holds all candidates.  Ties go to the smallest ``a``, then ``b``.
    """
    train = coletas.where(F.col("ph").isNotNull() & F.col("ph").between(0, 14)
                          & F.col("carac_ph").isin(PH_CLASSES))
    is_ = {cls: (F.col("carac_ph") == cls).cast("long") for cls in PH_CLASSES}
    per_value = train.groupBy("ph").agg(
        F.sum(is_[ACID] - is_[NEUTRAL]).alias("_d"), F.sum(is_[NEUTRAL] - is_[BASIC]).alias("_e"))
    # two numbers: training rows and basic rows
    totals = train.agg(F.count(F.lit(1)).alias("n"), F.sum(is_[BASIC]).alias("basic")).collect()[0]
    spark = coletas.sparkSession
    schema = "limiar_acido double, limiar_basico double, linhas bigint, acertos bigint, acerto double"
    if totals["n"] == 0:
        return spark.createDataFrame([], schema)
    sums = running_sums(per_value, "ph", ["_d", "_e"], number_bucket("ph"))
    scored = sums.select("ph", (F.col("cum__d") - F.col("_d")).alias("_f"),
                         (F.lit(totals["basic"]) + F.col("cum__e")).alias("_g"))
    # best a up to b: the largest f, then the smallest a
    keyed = scored.withColumn("_key", F.struct(F.col("_f"), (-F.col("ph")).alias("_neg_a")))
    best = previous_max(keyed, "ph", "_key", "_prev", number_bucket("ph")).withColumn(
        "_best", F.greatest(F.col("_prev"), F.col("_key")))
    pairs = best.select((-F.col("_best._neg_a")).alias("limiar_acido"),
                        F.col("ph").alias("limiar_basico"),
                        (F.col("_best._f") + F.col("_g")).alias("acertos"))
    top = pairs.orderBy(F.col("acertos").desc(), F.col("limiar_acido").asc(),
                        F.col("limiar_basico").asc()).limit(1)
    return top.select("limiar_acido", "limiar_basico", F.lit(totals["n"]).cast("long").alias("linhas"),
                      F.col("acertos").cast("long"),
                      (F.col("acertos") / F.lit(float(totals["n"]))).alias("acerto"))


def ph_class_mismatch(coletas: DataFrame, thresholds: DataFrame | None = None) -> DataFrame:
    """Samples whose stored class, read as its standard spelling, disagrees with their pH.

    The expected class comes from the learned thresholds (one row, joined
    as a broadcast).  Most rows hold a standard spelling already; only the
    others are joined with the table of distinct spellings, so that the
    normalising function runs once per spelling and no class is a hot key.
    """
    limits = thresholds if thresholds is not None else ph_class_thresholds(coletas)
    standard = F.lit(None).cast("string")
    for cls in reversed(PH_CLASSES):
        standard = F.when(F.col("_fold") == F.lit(folded_form(cls)), F.lit(cls)).otherwise(standard)
    rows = coletas.where(F.col("ph").isNotNull() & F.col("carac_ph").isNotNull()).select("coleta_id", "ph", "carac_ph")
    usual = F.col("carac_ph").isin(PH_CLASSES)
    other = rows.where(~usual)
    mapped = other.select("carac_ph").distinct().withColumn("_fold", _folded_udf(F.col("carac_ph"))).select(
        "carac_ph", standard.alias("classe_padrao"))
    rows = (rows.where(usual).withColumn("classe_padrao", F.col("carac_ph"))
            .unionByName(other.join(mapped, "carac_ph")).where(F.col("classe_padrao").isNotNull()))
    # thresholds: exactly one row of two numbers
    limit_row = limits.select("limiar_acido", "limiar_basico").collect()
    if not limit_row or limit_row[0]["limiar_acido"] is None:
        return rows.where(F.lit(False)).select(
            "coleta_id", "ph", "carac_ph", "classe_padrao",
            F.lit(None).cast("string").alias("classe_esperada"),
            F.lit(None).cast("double").alias("limiar_acido"),
            F.lit(None).cast("double").alias("limiar_basico"))
    judged = rows.withColumns({"limiar_acido": F.lit(limit_row[0]["limiar_acido"]),
                               "limiar_basico": F.lit(limit_row[0]["limiar_basico"])})
    expected = (F.when(F.col("ph") < F.col("limiar_acido"), F.lit(ACID))
                .when(F.col("ph") > F.col("limiar_basico"), F.lit(BASIC))
                .otherwise(F.lit(NEUTRAL)))
    return judged.withColumn("classe_esperada", expected).where(
        F.col("classe_esperada") != F.col("classe_padrao")).select(
        "coleta_id", "ph", "carac_ph", "classe_padrao", "classe_esperada",
        "limiar_acido", "limiar_basico")


# --- dew point ---------------------------------------------------------------

def dew_point_fit(coletas: DataFrame) -> DataFrame:
    """Least-squares fit ``dew = c0 + c1*air + c2*humidity`` with its RMSE.

    One distributed aggregation yields the centred cross-products (the
    sufficient statistics); the 3x3 normal equations are solved on the
    driver, and a second aggregation measures the residuals exactly.
    """
    spark = coletas.sparkSession
    train = coletas.where(F.col("ponto_orvalho_c").isNotNull() & F.col("temp_ar_c").isNotNull()
                          & F.col("umidade_ar_perc").isNotNull()
                          & F.col("umidade_ar_perc").between(0, 100))
    y, x1, x2 = F.col("ponto_orvalho_c"), F.col("temp_ar_c"), F.col("umidade_ar_perc")
    means = train.agg(F.count(F.lit(1)).alias("n"), F.avg(x1).alias("m1"), F.avg(x2).alias("m2"),
                      F.avg(y).alias("my")).collect()[0]
    schema = "intercepto double, coef_temp_ar double, coef_umidade double, linhas bigint, rmse double"
    n = means["n"]
    if n == 0:
        return spark.createDataFrame([(None, None, None, 0, None)], schema)
    d1, d2, dy = x1 - F.lit(means["m1"]), x2 - F.lit(means["m2"]), y - F.lit(means["my"])
    s = train.agg(F.sum(d1 * d1).alias("s11"), F.sum(d1 * d2).alias("s12"),
                  F.sum(d2 * d2).alias("s22"), F.sum(d1 * dy).alias("s1y"),
                  F.sum(d2 * dy).alias("s2y")).collect()[0]
    xtx = np.array([[s["s11"], s["s12"]], [s["s12"], s["s22"]]], dtype=float)
    xty = np.array([s["s1y"], s["s2y"]], dtype=float)
    c1, c2 = np.linalg.lstsq(xtx, xty, rcond=None)[0]
    c0 = means["my"] - c1 * means["m1"] - c2 * means["m2"]
    resid = y - (F.lit(float(c0)) + F.lit(float(c1)) * x1 + F.lit(float(c2)) * x2)
    sse = train.agg(F.sum(resid * resid).alias("sse")).collect()[0]["sse"]
    return spark.createDataFrame(
        [(float(c0), float(c1), float(c2), int(n), math.sqrt(sse / n))], schema)


# --- site clusters by distance ------------------------------------------------

EARTH_RADIUS_M = 6_371_008.8


def haversine_m(lat1, lon1, lat2, lon2):
    """Great-circle distance in metres on a sphere of radius 6,371,008.8 m."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _unit_vector(lat, lon):
    p, l = F.radians(lat), F.radians(lon)
    return F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)


def site_proximity_clusters(locais: DataFrame, radius_m: float = 25.0) -> DataFrame:
    """Groups of sites linked by distances of at most ``radius_m``, transitively.

    Sites at exactly the same point are one point.  Points fall into cells of a
    3-D grid so small that two points of a cell are always within the radius:
    each is linked to the smallest id of its cell and no pairs are compared
    there.  Between two nearby cells one link is enough, found by an equi-join
    on the cell with the exact distance as its condition; a dense cell's
    comparisons are spread over tasks like any skewed join.
    """
    sites = locais.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "local_id", "latitude", "longitude")
    points = sites.groupBy("latitude", "longitude").agg(F.min("local_id").alias("id"))
    chord = 2 * math.sin(radius_m / (2 * EARTH_RADIUS_M))
    axes = _unit_vector(F.col("latitude"), F.col("longitude"))
    edge = chord / math.sqrt(3) * 0.9999
    placed = saved(points.select("id", "latitude", "longitude", F.array(*[
        F.floor(a / edge) for a in axes]).alias("cell")), "points")
    inside = placed.groupBy("cell").agg(F.min("id").alias("first"))
    # points within the radius are at most two cells apart on each axis; each pair of cells is looked at once
    steps = [s for s in product(range(-2, 3), repeat=3) if s > (0, 0, 0)]
    probes = placed.select("cell", F.col("latitude").alias("lat1"), F.col("longitude").alias("lon1"), F.explode(
        F.array(*[F.array(*[F.col("cell")[i] + d for i, d in enumerate(s)]) for s in steps])).alias("other"))
    targets = placed.select(F.col("cell").alias("other"), "latitude", "longitude")
    near = probes.join(targets, (probes["other"] == targets["other"]) & (
        haversine_m(F.col("lat1"), F.col("lon1"), F.col("latitude"), F.col("longitude")) <= F.lit(radius_m)))
    touching = near.select("cell", targets["other"]).distinct()
    links = (touching.join(inside.withColumnRenamed("first", "src"), "cell")
             .join(inside.select(F.col("cell").alias("other"), F.col("first").alias("dst")), "other"))
    labels = connected_components(links.select("src", "dst")).withColumnRenamed("id", "first")
    groups = (placed.join(inside, "cell").join(labels, "first", "left")
              .select("latitude", "longitude", F.coalesce("label", "first").alias("grupo")))
    members = sites.join(groups, ["latitude", "longitude"])
    sizes = members.groupBy("grupo").agg(F.count(F.lit(1)).alias("tamanho"))
    return members.join(sizes, "grupo").select("local_id", "grupo", "tamanho")


# --- regions --------------------------------------------------------------

def site_region_kmeans(locais: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Assign each site with coordinates to one of ``k`` regions (k-means on 3-D unit vectors).

    Unit vectors make Euclidean distance follow distance on the globe.  The
    fit is Spark ML's distributed k-means; the output gives each site's
    region and the region's centre in degrees.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    sites = locais.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    x, y, z = _unit_vector(F.col("latitude"), F.col("longitude"))
    vec = VectorAssembler(inputCols=["_x", "_y", "_z"], outputCol="_features").transform(
        sites.select("local_id", "latitude", "longitude", x.alias("_x"), y.alias("_y"), z.alias("_z")))
    n_distinct = vec.select("latitude", "longitude").distinct().count()
    model = KMeans(k=max(1, min(k, n_distinct)), seed=seed, featuresCol="_features",
                   predictionCol="regiao").fit(vec)
    assigned = model.transform(vec)
    centres = assigned.groupBy("regiao").agg(F.avg("latitude").alias("centro_latitude"),
                                             F.avg("longitude").alias("centro_longitude"),
                                             F.count(F.lit(1)).alias("sites_na_regiao"))
    return assigned.select("local_id", "latitude", "longitude", "regiao").join(centres, "regiao").select(
        "local_id", "latitude", "longitude", F.col("regiao").cast("long").alias("regiao"),
        "centro_latitude", "centro_longitude", "sites_na_regiao")


# --- forecast ------------------------------------------------------------------

FORECAST_SCHEMA = ("local_categoria string, semana date, temp_agua_prevista double, "
                   "semanas_de_historico bigint")


#: Weeks of readings that weigh as much as the assumption of no yearly cycle and no trend.
FORECAST_PRIOR_WEEKS = (4.0, 26.0)


def fit_weekly_series(weeks: np.ndarray, means: np.ndarray, counts: np.ndarray, future: np.ndarray) -> np.ndarray:
    """Predict ``future`` weeks from weekly means by level, yearly cycle and trend.

    A penalised least-squares fit: with little history the cycle and the trend
    stay near zero, and they take shape as weeks accumulate.
    """
    def design(t):
        angle = 2 * math.pi * t / 52.1775
        return np.column_stack([np.ones_like(t), np.sin(angle), np.cos(angle), (t - weeks.mean()) / 52.1775])

    x, weight = design(weeks), counts / counts.mean()
    cycle, trend = FORECAST_PRIOR_WEEKS
    level = np.average(means, weights=weight)
    normal = (x * weight[:, None]).T @ x + np.diag([1e-9, cycle, cycle, trend])
    return level + design(future) @ np.linalg.solve(normal, x.T @ (weight * (means - level)))


def _forecast_category(horizon: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        t0 = pd.Timestamp("2000-01-03")
        weeks = ((pd.to_datetime(pdf["semana"]) - t0).dt.days // 7).to_numpy(dtype=float)
        future = weeks.max() + np.arange(1, horizon + 1, dtype=float)
        predicted = fit_weekly_series(weeks, pdf["media"].to_numpy(dtype=float), pdf["n"].to_numpy(dtype=float), future)
        dates = [(t0 + pd.Timedelta(days=int(7 * f))).date() for f in future]
        return pd.DataFrame({"local_categoria": pdf["local_categoria"].iloc[0], "semana": dates,
                             "temp_agua_prevista": predicted, "semanas_de_historico": len(weeks)})
    return fit


def water_temperature_forecast(coletas: DataFrame, locais: DataFrame, horizon: int = 8) -> DataFrame:
    """Weekly water-temperature forecast per site category for ``horizon`` weeks.

    Plausible readings (0 to 100 °C) are averaged per category and week on
    the cluster; each category's weekly series (a few hundred points at
    most per year of history) is then fitted by :func:`fit_weekly_series` in a
    grouped pandas function.
    """
    sites = locais.select("local_id", site_category(F.col("descricao_local")).alias("local_categoria"))
    readings = coletas.where(F.col("data_hora").isNotNull() & F.col("temp_agua_c").between(0, 100)).join(
        sites, "local_id")
    weekly = readings.groupBy("local_categoria",
                              F.to_date(F.date_trunc("week", F.col("data_hora"))).alias("semana")).agg(
        F.avg("temp_agua_c").alias("media"), F.count(F.lit(1)).alias("n"))
    return weekly.groupBy("local_categoria").applyInPandas(_forecast_category(horizon), FORECAST_SCHEMA)


# --- anomaly scores ---------------------------------------------------------------

ANOMALY_READINGS = ["ph", "turbidez_ntu", "temp_agua_c", "temp_ar_c", "umidade_ar_perc",
                    "ponto_orvalho_c"]


def reading_anomaly_scores(coletas: DataFrame, readings: list[str] | None = None,
                           accuracy: int = 10_000) -> DataFrame:
    """Score of how unusual each sample's combination of readings is.

    The score is the Mahalanobis distance from the joint distribution of the
    readings that a sample has, brought to one scale whatever their number
    (about a standard normal variable for ordinary samples).  So a dew point
    above the air temperature stands out although both values are common.
    ``medida_mais_atipica`` is the reading that fits the others least.
    Means and covariances are one distributed aggregation over values limited
    to 4 robust deviations around the median, so typing errors don't widen
    them.  Readings that don't vary say nothing and are left out; samples
    without any other have a null score.
    """
    readings = readings or ANOMALY_READINGS
    schema = "pontuacao double, medida_mais_atipica string"
    quarters = coletas.agg(*[F.percentile_approx(F.when(~F.isnan(c), F.col(c)), [0.25, 0.5, 0.75], accuracy).alias(c)
                             for c in readings]).first()
    varying = [c for c in readings if quarters[c] and quarters[c][2] > quarters[c][0]]
    if not varying:
        return coletas.select("coleta_id", F.lit(None).cast("double").alias("pontuacao"),
                              F.lit(None).cast("string").alias("medida_mais_atipica"))
    middle = np.array([quarters[c][1] for c in varying])
    width = np.array([(quarters[c][2] - quarters[c][0]) / 1.349 for c in varying])
    scaled = [F.when(~F.isnan(c), (F.col(c) - F.lit(float(m))) / F.lit(float(w)))
              for c, m, w in zip(varying, middle, width)]
    held = coletas.select(*[F.greatest(F.lit(-4.0), F.least(F.lit(4.0), z)).alias(f"z{i}") for i, z in enumerate(scaled)])
    pairs = [(i, j) for i in range(len(varying)) for j in range(i, len(varying))]
    sums = held.agg(*[F.avg(f"z{i}").alias(f"m{i}") for i in range(len(varying))],
                    *[F.covar_pop(f"z{i}", f"z{j}").alias(f"c{i}_{j}") for i, j in pairs]).first()
    mean = np.array([sums[f"m{i}"] for i in range(len(varying))])
    spread = np.zeros((len(varying), len(varying)))
    for i, j in pairs:
        spread[i, j] = spread[j, i] = sums[f"c{i}_{j}"] or 0.0
    spread += np.eye(len(varying)) * 1e-3  # readings rounded to a tenth never determine each other exactly

    @F.pandas_udf(schema)
    def score(*columns: pd.Series) -> pd.DataFrame:
        z = np.column_stack([c.to_numpy(dtype=float) for c in columns]) - mean
        known = ~np.isnan(z)
        points, oddest = np.full(len(z), np.nan), np.full(len(z), None, object)
        for pattern in np.unique(known, axis=0):
            if pattern.any():
                rows = np.flatnonzero((known == pattern).all(axis=1))
                inverse, k = np.linalg.inv(spread[np.ix_(pattern, pattern)]), pattern.sum()
                x = z[np.ix_(rows, pattern)]
                pull = x @ inverse
                # a chi-squared variable's cube root is close to normal
                points[rows] = (np.cbrt((pull * x).sum(axis=1) / k) - (1 - 2 / (9 * k))) / math.sqrt(2 / (9 * k))
                oddest[rows] = np.array(varying)[pattern][np.argmax(np.abs(pull) / np.sqrt(np.diag(inverse)), axis=1)]
        return pd.DataFrame({"pontuacao": pd.Series(points).astype(object).where(~np.isnan(points), None).astype("Float64"),
                             "medida_mais_atipica": oddest})

    return coletas.select("coleta_id", score(*scaled).alias("_s")).select("coleta_id", "_s.*")
