"""Positions, running values and bins on small frames, with buckets small enough to matter."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from hydrolens import schemas
from hydrolens.operators import distributions, ordering, view
from hydrolens.operators.ordering import number_bucket
from hydrolens.plans import details, overview, quality
from tests.conftest import assert_same_rows, data_dir, plan_lines
from tests.test_edge_cases import coletas_df

CASES = [
    (details.newest_first, details.NEWEST_FIRST_POSITIONS_SQL),
    (details.sort_by_site_order, details.SITE_ORDER_POSITIONS_SQL),
    (details.sample_catalog, details.CATALOGUE_SQL),
    (quality.late_entries, quality.LATE_ENTRIES_SQL),
    (overview.select_rows, overview.SCATTER_PICK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_many_id_buckets_match_reference_sql(spark, monkeypatch, job, sql):
    monkeypatch.setattr(ordering, "IDS_PER_BUCKET_BITS", 7)
    assert_same_rows(job(spark, data_dir("sf0.01")), sql, "sf0.01")


def test_running_values_across_buckets(spark):
    r = random.Random(1)
    rows = [(x, r.choice([None, r.randint(0, 99)]), r.choice("ab")) for x in r.sample(range(-500, 500), 200)]
    df = spark.createDataFrame([(x / 7, v, g) for x, v, g in rows], "k double, v int, g string")
    got = {row["k"]: row["m"] for row in ordering.previous_max(df, "k", "v", "m", number_bucket("k")).collect()}
    sums = ordering.running_sums(df.fillna(0), "k", ["v"], number_bucket("k"), ["g"]).collect()
    for x, _, g in rows:
        before = [v for y, v, _ in rows if y < x and v is not None]
        assert got[x / 7] == max(before, default=None)
        assert [s["cum_v"] for s in sums if s["k"] == x / 7] == [sum(v or 0 for y, v, h in rows if y <= x and h == g)]


def test_positions_of_rows_without_a_time(spark, monkeypatch):
    monkeypatch.setattr(ordering, "IDS_PER_BUCKET_BITS", 1)
    day = dt.datetime(2024, 1, 1)
    rows = [(i, None if i % 3 else day + dt.timedelta(seconds=i * 37 % 200), f"u{i % 2}") for i in range(60)]
    got = ordering.newest_first(spark.createDataFrame(rows, "coleta_id long, data_hora timestamp_ntz, url_foto string"))
    order = sorted(rows, key=lambda x: (x[1] is None, -(x[1] or day).timestamp(), x[0]))
    assert [r["coleta_id"] for r in got.orderBy("posicao").collect()] == [x[0] for x in order]
    assert [r["posicao"] for r in got.orderBy("posicao").collect()] == list(range(60))


@pytest.mark.parametrize("values", [[0.0, 14.9999999999], [0.0, 3_999_999.9, 30_000_000.0], [-7.5, -0.1, 0.0, 0.3], [5.0],
                                    [0.1 * k for k in range(40)]])
def test_histogram_counts_every_value(spark, values):
    df = spark.createDataFrame([(v,) for v in [*values, None]], "v double")
    bins = distributions.histogram(df, "v").collect()
    assert sum(b["contagem"] for b in bins) == len(values)
    for b in bins:
        assert b["contagem"] == sum(b["bin_inicio"] <= v < b["bin_fim"] for v in values)


def test_labels_keep_the_clock_time_in_any_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    row = spark.createDataFrame([(1, dt.datetime(2024, 3, 10, 2, 30), "Copa")],
                                "coleta_id long, data_hora timestamp_ntz, descricao_local string")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # this hour was skipped there
        label = row.select(ordering.sample_label(*map(F.col, row.columns))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert label == "  #01 | 10/03/2024 02:30 | Copa"


@pytest.mark.parametrize("number", [ordering.newest_first, ordering.sort_by_site_order])
def test_numbering_moves_only_what_it_needs(spark, number):
    """Site columns and direct links are added to numbered rows; a site id that repeats gives a row each time."""
    tables = (coletas_df(spark, [{"coleta_id": i, "local_id": i % 4} for i in range(12)]),
              spark.createDataFrame([(0, 1.0, 2.0, "Anexo I"), (1, 1.0, 2.0, "Torre 2"), (1, 3.0, 2.0, None), (2, None, None, "x")], schemas.LOCAIS),
              spark.createDataFrame([(1, "https://drive.google.com/open?id=u"), (1, "v"), (5, None)], schemas.FOTOS))
    moved = []
    got = view.numbered_view(*tables, lambda rows: moved.append(set(rows.columns)) or number(rows))
    assert not moved[0] & {"latitude", "longitude", "descricao_local", "url_foto_view"}
    want = view.enriched_view(*tables)
    assert got.columns == [*want.columns, "posicao"]
    assert sorted(map(repr, got.drop("posicao").collect())) == sorted(map(repr, want.collect()))
    assert sorted(r["posicao"] for r in got.collect()) == list(range(want.count()))


def test_outliers_are_found_where_rows_are(spark):
    """Two groups must not draw all rows into two tasks."""
    values = spark.createDataFrame([(g, float(x)) for g in "ab" for x in [*range(20), 500]], "g string, x double")
    found = distributions.outliers(values, "g", "x")
    assert not any("Exchange hashpartitioning" in line for line in plan_lines(found))
    assert sorted(map(tuple, found.collect())) == [("a", 500.0), ("b", 500.0)]
