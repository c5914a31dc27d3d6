"""Learned rules on small frames made up for the tests, and on held-out data."""

from __future__ import annotations

import math
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from hydrolens.operators import models
from hydrolens.operators.components import connected_components
from hydrolens.plans import insights
from tests.conftest import data_dir

SITES = "local_id long, latitude double, longitude double"
METRE = 1 / 111_195  # degrees of latitude


def clusters(spark, rows, radius=25.0):
    return {r["local_id"]: (r["grupo"], r["tamanho"]) for r in models.site_proximity_clusters(
        spark.createDataFrame(rows, SITES), radius).collect()}


def test_a_long_chain_of_sites_is_one_group(spark):
    chain = [(i, -3.7 + i * 20 * METRE, -38.5) for i in range(300)]
    random.Random(1).shuffle(chain)
    got = clusters(spark, [*chain, (900, 10.0, 10.0), (901, 10.0, 10.0), (902, None, 1.0)])
    assert {got[i] for i in range(300)} == {(0, 300)}
    assert got[900] == got[901] == (900, 2) and 902 not in got


def test_clusters_equal_all_pairs(spark):
    r = random.Random(5)
    rows = [(i, -3.7 + r.random() * 400 * METRE, -38.5 + r.random() * 400 * METRE) for i in range(250)]

    def distance(a, b):
        p, q = math.radians(a[1]), math.radians(b[1])
        h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
        return 2 * models.EARTH_RADIUS_M * math.asin(math.sqrt(h))

    group = {a[0]: a[0] for a in rows}
    for _ in rows:
        before = dict(group)
        for a in rows:
            group[a[0]] = min(group[b[0]] for b in rows if distance(a, b) <= 25)
        if before == group:
            break
    assert {i: g for i, (g, _) in clusters(spark, rows).items()} == group


def test_components_need_few_rounds_and_no_order(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(7, 7), (100, 101)], "src long, dst long")
    assert {r["id"]: r["label"] for r in connected_components(links).collect()} == {
        **{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_mismatches_equal_a_plain_search(spark):
    import unicodedata

    def fold(t):
        return "".join(c for c in unicodedata.normalize("NFD", t) if not unicodedata.combining(c)).strip().lower()

    t = insights.ph_class_thresholds(spark, data_dir("sf0.01")).first()
    standard = {fold(c): c for c in ("Ácido", "Neutro", "Básico")}
    want = set()
    for i, ph, text in duckdb.connect().execute(
            f"SELECT coleta_id, ph, carac_ph FROM read_parquet('{data_dir('sf0.01')}/coletas.parquet') "
            "WHERE ph IS NOT NULL AND carac_ph IS NOT NULL").fetchall():
        expected = "Ácido" if ph < t.limiar_acido else "Básico" if ph > t.limiar_basico else "Neutro"
        if standard.get(fold(text), expected) != expected:
            want.add((i, standard[fold(text)], expected))
    got = insights.ph_class_mismatch(spark, data_dir("sf0.01")).collect()
    assert {(r.coleta_id, r.classe_padrao, r.classe_esperada) for r in got} == want and len(got) == len(want) > 0


def test_a_dew_point_above_the_air_temperature_stands_out(spark):
    rows = spark.read.parquet(f"{data_dir('sf0.01')}/coletas.parquet")
    odd = rows.where("temp_ar_c between 24 and 26 and umidade_ar_perc between 50 and 60 and ponto_orvalho_c < 20").limit(1)
    planted = odd.withColumn("coleta_id", F.lit(-1).cast("long")).withColumn("ponto_orvalho_c", F.col("temp_ar_c") + 2)
    scores = {r["coleta_id"]: r for r in models.reading_anomaly_scores(rows.unionByName(planted)).collect()}
    values = [r["pontuacao"] for r in scores.values() if r["pontuacao"] is not None]
    assert len(scores) == rows.count() + 1
    assert np.mean(np.array(values) > scores[-1]["pontuacao"]) < 0.03


def test_readings_that_do_not_vary_give_no_score(spark):
    one = spark.read.parquet(f"{data_dir('sf0.01')}/coletas.parquet").limit(1)
    assert [r["pontuacao"] for r in models.reading_anomaly_scores(one).collect()] == [None]


@pytest.mark.parametrize("history", [1, 5, 20, 60, 130])
def test_forecasts_of_held_out_weeks(history):
    r = np.random.default_rng(history)
    weeks = np.arange(history + 8, dtype=float)
    truth = 22 + 3 * np.sin(2 * math.pi * weeks / 52.1775) + 0.01 * weeks
    seen = truth + r.normal(0, 0.5, len(weeks))
    predicted = models.fit_weekly_series(weeks[:history], seen[:history], np.full(history, 50.0), weeks[history:])
    assert np.abs(predicted - truth[history:]).max() < (1.5 if history > 52 else 5)


def test_regions_are_no_worse_than_a_plain_fit(spark):
    rows = insights.site_region_kmeans(spark, data_dir("sf0.1")).collect()
    points = np.array([(r.latitude, r.longitude) for r in rows])
    spread = sum(((points[[r.regiao == k for r in rows]] - points[[r.regiao == k for r in rows]].mean(axis=0)) ** 2).sum()
                 for k in {r.regiao for r in rows})
    assert spread < 0.5 * ((points - points.mean(axis=0)) ** 2).sum()
