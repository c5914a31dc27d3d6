"""Clean tables, alert episodes and daily totals on rows made up for the test, and laws on the test tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from hydrolens import schemas
from hydrolens.operators import cleaning, cube, episodes
from hydrolens.operators.filters import Filters
from hydrolens.plans import overview
from hydrolens.plans.common import sources
from hydrolens.sources import snapshots
from tests.conftest import data_dir, normalized, plan_lines

NOON = dt.datetime(2024, 5, 1, 12)


def sample(coleta_id, local_id=1, when=NOON, note=None, ph=7.0, classe="Neutro", turbidity=1.0, water=20.0, humidity=50.0):
    return (coleta_id, local_id, when, note, ph, classe, turbidity, water, 25.0, humidity, 1e-7, 1e-7, 10.0)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_every_row_has_one_place(spark):
    coletas = spark.createDataFrame([
        sample(1), sample(2), sample(3, 2, ph=70.0, classe=" ÁCIDO"), sample(4, None), sample(5, 99), sample(6, 99),
        sample(7, classe="?", humidity=101.0, water=-127.0), sample(8, when=None, turbidity=-1.0)], schemas.COLETAS)
    locais = spark.createDataFrame([(1, 1.0, 2.0, "Copa"), (2, 1.0, 2.0, " copa "), (3, None, 2.0, "Copa")], schemas.LOCAIS)
    fotos = spark.createDataFrame([(1, "a"), (2, "a"), (2, "b"), (2, None), (3, "a"), (6, "c"), (100, "d"), (3, "a")], schemas.FOTOS)
    got = cleaning.clean_tables(coletas, locais, fotos)
    assert rows(got.coletas, "coleta_id", "local_id", "carac_ph", "links_foto") == [
        (1, 1, "Neutro", 2), (3, 1, "Ácido", 1), (7, 1, None, 0), (8, 1, "Neutro", 0)]
    assert rows(got.coletas.where("coleta_id = 3"), "ph", "h_ion_conc", "oh_ion_conc", "ponto_orvalho_c") == [(None, None, None, 10.0)]
    assert rows(got.coletas_removidas, "coleta_id", "motivo", "original_id") == [
        (2, "repetida", 1), (4, "sem_local", None), (5, "local_desconhecido", None), (6, "local_desconhecido", 5)]
    assert rows(got.valores_apagados, "coleta_id", "coluna", "valor", "texto") == [
        (3, "h_ion_conc", 1e-7, None), (3, "oh_ion_conc", 1e-7, None), (3, "ph", 70.0, None), (7, "carac_ph", None, "?"),
        (7, "ponto_orvalho_c", 10.0, None), (7, "temp_agua_c", -127.0, None), (7, "umidade_ar_perc", 101.0, None),
        (8, "turbidez_ntu", -1.0, None)]
    assert rows(got.locais, "local_id") == [(1,), (3,)]
    assert rows(got.locais_removidos, "local_id", "canonico") == [(2, 1)]
    assert rows(got.fotos, "coleta_id", "url_foto") == [(1, "a"), (1, "b"), (3, "a")]
    assert rows(got.fotos_removidas, "coleta_id", "url_foto", "linhas", "motivo") == [
        (1, "a", 1, "repetida"), (100, "d", 1, "sem_amostra"), (2, None, 1, "sem_link"), (3, "a", 1, "repetida"),
        (6, "c", 1, "sem_amostra")]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_kept_and_removed_add_up_to_the_input(spark, scale):
    s = sources(spark, data_dir(scale))
    got = cleaning.clean_tables(s.coletas, s.locais, s.fotos)
    ids = sorted(r[0] for part in (got.coletas, got.coletas_removidas) for r in part.select("coleta_id").collect())
    assert ids == sorted(r[0] for r in s.coletas.select("coleta_id").collect())
    removed = got.fotos_removidas.agg(F.sum("linhas")).first()[0]
    assert got.fotos.count() + removed == s.fotos.count()
    assert got.locais.count() + got.locais_removidos.count() == s.locais.count()


def test_tables_are_published_together(spark, tmp_path):
    one = spark.range(3)
    version = snapshots.publish_all({"a": one, "b": one.where("id > 1")}, str(tmp_path))
    assert version.rows == 4 and snapshots.read_table(spark, snapshots.latest_version(spark, str(tmp_path)), "b").count() == 1
    with pytest.raises(Exception, match="broken"):
        snapshots.publish_all({"a": spark.range(9), "b": one.select(F.raise_error(F.lit("broken")))}, str(tmp_path))
    assert snapshots.latest_version(spark, str(tmp_path)) == version


def plain_episodes(samples):
    """Walk each site's samples in order, one warning at a time."""
    raised = {"pH Ácido": lambda s: None if s[5] is None else s[5] == "Ácido",
              "Turbidez Alta": lambda s: None if s[6] is None else int(s[6]) > 100,
              "Água Aquecida": lambda s: None if s[7] is None else s[7] > 25}
    found = []
    for alert, test in raised.items():
        for site in {s[1] for s in samples if s[1] is not None}:
            run = None
            for s in sorted((s for s in samples if s[1] == site and s[2]), key=lambda s: (s[2], s[0])):
                if test(s):
                    run = run or [site, alert, s[0], s[2], None, 0, None]
                    run[4], run[5] = s[2], run[5] + 1
                elif test(s) is False and run:
                    found.append((*run[:6], s[2]))
                    run = None
            if run:
                found.append(tuple(run))
    return found


def test_episodes_match_a_plain_walk(spark):
    """Runs cross the borders of stretches of days; times tie, and readings, times and sites are missing."""
    r = random.Random(5)
    samples = [sample(i, r.choice([1, 1, 1, 2, 3, None]), r.choice([None] + [NOON + dt.timedelta(days=d) for d in range(60)] * 3),
                      classe=r.choice(["Ácido", "Ácido", "Neutro", None]), turbidity=r.choice([100.9, 101.0, 500.0, None]),
                      water=r.choice([25.0, 25.1, 30.0, 31.0, None])) for i in range(600)]
    got = episodes.alert_episodes(spark.createDataFrame(samples, schemas.COLETAS))
    assert normalized(tuple(r) for r in got.collect()) == normalized(plain_episodes(samples))
    assert episodes.alert_episodes(spark.createDataFrame([], schemas.COLETAS)).count() == 0
    plan = plan_lines(got)
    last = max(i for i, line in enumerate(plan) if "Exchange" in line)
    assert not any("Generate" in line for line in plan[last:])  # samples move as they are, not once for each warning


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_any_filter_is_answered_from_the_daily_totals(spark, scale):
    s = sources(spark, data_dir(scale))
    totals = cube.overview_cube(s.coletas, s.locais, s.fotos).cache()
    r = random.Random(2)
    for _ in range(6):
        start = dt.date(2023, 1, 1) + dt.timedelta(days=r.randrange(900))
        chosen = Filters(r.choice(["Todos", "Anexo I", "Prédio 1", "nowhere"]),
                         r.choice([("Todas",), ("Ácido", "Neutro"), (), ("acido",)]),
                         r.choice([None, start]), r.choice([None, start + dt.timedelta(days=r.randrange(300))]))
        direct = overview.overview_summary(spark, data_dir(scale), chosen)
        answered = cube.summary_from_cube(totals, chosen)
        assert answered.dtypes == direct.dtypes
        assert normalized(map(tuple, answered.collect())) == normalized(map(tuple, direct.collect())), chosen
    totals.unpersist()


def test_checking_leaves_samples_where_they_are(spark):
    """Copies are rare and sites few, so samples are not shuffled to meet them."""
    coletas = spark.createDataFrame([sample(1), sample(2), sample(3, note="a", ph=None), sample(4, note=None, ph=None)], schemas.COLETAS)
    checked = cleaning.checked_samples(coletas, spark.createDataFrame([(1, 1.0, 2.0, "Copa")], schemas.LOCAIS))
    assert not any("Exchange hashpartitioning" in line for line in plan_lines(checked))
    assert rows(checked, "coleta_id", "original_id", "canonico") == [(1, None, 1), (2, 1, 1), (3, None, 1), (4, None, 1)]
