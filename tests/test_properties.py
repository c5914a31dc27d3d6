"""Queries without an exact SQL statement, checked against brute-force computations."""

from __future__ import annotations

import json
import math
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hydrolens.operators.selection import Selection, cross_filter
from hydrolens.plans import insights, overview, quality
from tests.conftest import data_dir, duck

SCALES = ["sf0.01", "odd"]


def _table(scale, sql):
    return duck(scale).sql(sql).fetchall()


@pytest.mark.parametrize("scale", SCALES)
def test_proximity_clusters_match_all_pairs(spark, scale):
    sites = _table(scale, "SELECT local_id, latitude, longitude FROM locais "
                          "WHERE latitude IS NOT NULL AND longitude IS NOT NULL")
    parent = {s[0]: s[0] for s in sites}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def dist(a, b):
        p1, p2 = math.radians(a[1]), math.radians(b[1])
        dp, dl = p2 - p1, math.radians(b[2]) - math.radians(a[2])
        h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
        return 2 * 6_371_008.8 * math.asin(min(1.0, math.sqrt(h)))

    for i, a in enumerate(sites):
        for b in sites[i + 1:]:
            if dist(a, b) <= 25.0:
                parent[find(a[0])] = find(b[0])
    groups = defaultdict(list)
    for s in sites:
        groups[find(s[0])].append(s[0])
    want = {m: (min(g), len(g)) for g in groups.values() for m in g}
    got = {r.local_id: (r.grupo, r.tamanho)
           for r in insights.site_proximity_clusters(spark, data_dir(scale)).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_spelling_variants(spark, scale):
    descs = [r[0] for r in _table(scale, "SELECT descricao_local FROM locais")]
    forms = defaultdict(Counter)
    for d in descs:
        if d is not None:
            forms[" ".join(unicodedata.normalize("NFC", d).lower().split())][d] += 1
    want = {f: (len(c), sum(c.values())) for f, c in forms.items() if f and len(c) >= 2}
    got = {r.forma_normal: (r.variantes, r.sites)
           for r in quality.site_description_variants(spark, data_dir(scale)).collect()}
    assert got == want

    standard = ["Ácido", "Neutro", "Básico"]

    def fold(t):
        return "".join(ch for ch in unicodedata.normalize("NFD", t)
                       if not unicodedata.combining(ch)).strip().lower()

    classes = Counter(r[0] for r in _table(scale, "SELECT carac_ph FROM coletas") if r[0] is not None)
    want_ph = {c: (n, next((s for s in standard if fold(s) == fold(c)), None))
               for c, n in classes.items() if c not in standard}
    got_ph = {r.carac_ph: (r.linhas, r.classe_padrao)
              for r in quality.carac_ph_variants(spark, data_dir(scale)).collect()}
    assert got_ph == want_ph


@pytest.mark.parametrize("scale", SCALES)
def test_dew_point_fit_matches_least_squares(spark, scale):
    rows = np.array(_table(scale, """SELECT ponto_orvalho_c, temp_ar_c, umidade_ar_perc FROM coletas
        WHERE ponto_orvalho_c IS NOT NULL AND temp_ar_c IS NOT NULL
          AND umidade_ar_perc BETWEEN 0 AND 100"""), dtype=float)
    x = np.column_stack([np.ones(len(rows)), rows[:, 1], rows[:, 2]])
    beta, *_ = np.linalg.lstsq(x, rows[:, 0], rcond=None)
    rmse = math.sqrt(np.mean((rows[:, 0] - x @ beta) ** 2))
    got = insights.dew_point_fit(spark, data_dir(scale)).collect()[0]
    assert got.linhas == len(rows)
    assert np.allclose([got.intercepto, got.coef_temp_ar, got.coef_umidade, got.rmse],
                       [*beta, rmse], rtol=1e-7, atol=1e-9)


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_quantiles_within_rank_error(spark, scale):
    exact = {(r.local_categoria, r.medida): r for r in
             insights.measurement_quartiles(spark, data_dir(scale)).collect()}
    values = defaultdict(list)
    for cat, medida, x in _table(scale, f"""
            WITH s AS ({insights.SAMPLES_SQL})
            SELECT local_categoria, 'ph', ph FROM s WHERE ph IS NOT NULL
            UNION ALL SELECT local_categoria, 'temp_agua_c', temp_agua_c FROM s WHERE temp_agua_c IS NOT NULL
            UNION ALL SELECT local_categoria, 'temp_ar_c', temp_ar_c FROM s WHERE temp_ar_c IS NOT NULL
            UNION ALL SELECT local_categoria, 'turbidez_ntu', turbidez_ntu FROM s WHERE turbidez_ntu IS NOT NULL
            UNION ALL SELECT local_categoria, 'umidade_ar_perc', umidade_ar_perc FROM s
              WHERE umidade_ar_perc IS NOT NULL"""):
        values[(cat, medida)].append(x)
    approx = insights.approx_measurement_quantiles(spark, data_dir(scale)).collect()
    assert {(r.local_categoria, r.medida) for r in approx} == set(exact)
    for r in approx:
        xs = np.sort(np.array(values[(r.local_categoria, r.medida)]))
        assert r.n == len(xs)
        for p, v in ((0.25, r.q1), (0.5, r.mediana), (0.75, r.q3)):
            assert v in set(xs)
            below = np.searchsorted(xs, v, "left") / len(xs)
            at_most = np.searchsorted(xs, v, "right") / len(xs)
            assert below <= p + 0.01 and at_most >= p - 0.01


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_estimates_and_frequent_sites(spark, scale):
    exact = {(d, c): (a, n) for d, c, a, n in _table(scale, f"""
        SELECT CAST(data_hora AS DATE), local_categoria, count(DISTINCT coleta_id), count(*)
        FROM ({insights.ENRICHED_SQL}) WHERE data_hora IS NOT NULL GROUP BY 1, 2""")}
    got = insights.approx_distinct_samples(spark, data_dir(scale)).collect()
    assert len(got) == len(exact)
    for r in got:
        a, n = exact[(r.dia, r.local_categoria)]
        assert r.linhas == n and abs(r.amostras_aprox - a) <= 0.05 * a


def test_scatter_points_follow_the_pie_selection(spark):
    base = spark.read.parquet(f"{data_dir('sf0.01')}/coletas.parquet").where("data_hora is not null").select(
        "coleta_id", "data_hora", "carac_ph", F.lit("x").alias("local_categoria"), F.lit(None).cast("string").alias("url_foto"))
    got = cross_filter(base, Selection(pie=(1,), scatter=(0, 3, 500, 10**9)))
    rows = base.collect()
    second = sorted(Counter(r.carac_ph for r in rows if r.carac_ph is not None).items(), key=lambda x: (-x[1], x[0]))[1][0]
    order = sorted((r for r in rows if r.carac_ph == second), key=lambda r: (-r.data_hora.timestamp(), r.coleta_id))
    assert {r.coleta_id for r in got.collect()} == {order[i].coleta_id for i in (0, 3, 500)}


def test_dashboard_figures_equal_the_single_jobs(spark):
    """Without chart selections each figure holds the rows of its own job."""
    singles = {"kpis": overview.kpi_report, "pizza_ph": overview.ph_distribution, "barras_locais": overview.site_counts,
               "dispersao": overview.scatter_series, "mapa": overview.geo_counts,
               "histograma_turbidez": overview.turbidity_histogram,
               "boxplot_temperaturas": overview.temperature_box_stats,
               "outliers_temperaturas": overview.temperature_outliers}
    found = defaultdict(list)
    for r in overview.overview_dashboard(spark, data_dir("sf0.01"), selection=Selection()).collect():
        found[r.figura].append(json.loads(r.linha))
    assert set(found) == set(singles)
    for name, job in singles.items():
        rows = [r.asDict() for r in job(spark, data_dir("sf0.01")).collect()]
        assert sorted(map(repr, found[name])) == sorted(map(repr, rows)), name


@pytest.mark.parametrize("scale", SCALES)
def test_models_run_on_whole_tables(spark, scale):
    regions = insights.site_region_kmeans(spark, data_dir(scale)).collect()
    n_sites = _table(scale, "SELECT count(*) FROM locais WHERE latitude IS NOT NULL AND longitude IS NOT NULL")[0][0]
    assert len(regions) == n_sites
    forecast = insights.water_temperature_forecast(spark, data_dir(scale)).collect()
    assert forecast and all(0 <= r.temp_agua_prevista <= 100 for r in forecast)
    scores = insights.reading_anomaly_scores(spark, data_dir(scale))
    assert scores.count() == _table(scale, "SELECT count(*) FROM coletas")[0][0]
