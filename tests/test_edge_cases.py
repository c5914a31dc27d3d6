"""Edge cases on small hand-made frames, with answers worked out by hand.

All readings, site descriptions and photo links here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from hydrolens import schemas
from hydrolens.operators import (distributions, filters, ordering, reports,
                                 selection, summaries, view)
from hydrolens.sources import snapshots, tables

H = "https://drive.google.com"


def coletas_df(spark, rows):
    """Sample rows given as dicts; missing fields are null."""
    names = schemas.COLETAS.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.COLETAS)


def enriched_df(spark, rows):
    """Enriched-view rows given as dicts; missing fields are null."""
    sch = schemas.COLETAS
    fields = [f for f in sch.fields if f.name != "local_id"]
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)
    ddl += ", latitude double, longitude double, descricao_local string, url_foto string"
    ddl += ", local_categoria string, url_foto_view string"
    names = [c.split()[0] for c in ddl.split(", ")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ddl)


@pytest.mark.parametrize("url,view_url,file_id,status", [
    (f"{H}/open?id=ABC", f"{H}/uc? export=view&id=ABC", "ABC", "ok"),
    (f"{H}/uc?id=ABC&export=view", f"{H}/uc? export=view&id=ABC", "ABC", "ok"),
    (f"{H}/file/d/ABC/view", f"{H}/file/d/ABC/view", "ABC", "ok"),
    (f"{H}/file/d/ABC/view?ouid=123", f"{H}/uc? export=view&id=123", "123", "ok"),
    (f"{H}/open?id=Aid=B", f"{H}/uc? export=view&id=A", "A", "ok"),
    (f"{H}/open?id=", f"{H}/uc? export=view&id=", None, "invalid"),
    (f"{H}/drive/folders/ABC", f"{H}/drive/folders/ABC", None, "invalid"),
    ("https://example.org/a.jpg?id=1", "https://example.org/a.jpg?id=1", None, "invalid"),
    ("", "", None, "invalid"),
    (None, None, None, "missing"),
])
def test_photo_links(spark, url, view_url, file_id, status):
    fotos = spark.createDataFrame([(1, url)], "coleta_id bigint, url_foto string")
    assert reports.normalize_photo_urls(fotos).collect()[0]["url_foto_view"] == view_url
    r = reports.resolve_photo_links(fotos).collect()[0]
    assert (r["foto_id"], r["foto_status"]) == (file_id, status)
    if status == "invalid":
        assert r["foto_link"] == url and r["foto_miniatura"] is None


@pytest.mark.parametrize("text,category", [
    ("Bebedouro Anexo I", "Anexo I"), ("anexo 2 - copa", "Anexo II"),
    ("ANEXO III laboratório", "Anexo III"), ("Anexo IV", "Anexo IV"),
    ("PRÉDIO 1 térreo", "Prédio 1"), ("predio 2", "Prédio 2"), ("Torre 2 cobertura", "Prédio 2"),
    ("Lago", "Outros"), ("anexo 3", "Anexo III"), ("anexo 4", "Anexo IV"),
    ("Anexo 10", "Anexo I"), ("Anexo II perto do Prédio 1", "Anexo II"), ("Torre 1", "Outros"),
    ("Anexo V", "Outros"), ("PRÉDIO 2", "Outros"), ("Anexo  II", "Outros"), (None, "Outros"),
])
def test_site_categories(spark, text, category):
    locais = spark.createDataFrame([(1, 0.0, 0.0, text)], schemas.LOCAIS)
    assert view.categorized_sites(locais).collect()[0]["local_categoria"] == category


def test_joins_keep_photo_repeats_and_drop_orphans(spark):
    coletas = coletas_df(spark, [{"coleta_id": 1, "local_id": 10, "ph": 6.0},
                                 {"coleta_id": 2, "local_id": 10, "ph": 9.0},
                                 {"coleta_id": 3, "local_id": None, "ph": 1.0},
                                 {"coleta_id": 4, "local_id": 99, "ph": 1.0}])
    locais = spark.createDataFrame([(10, 1.0, 2.0, "x")], schemas.LOCAIS)
    fotos = spark.createDataFrame([(1, "a"), (1, "b"), (5, "c")], schemas.FOTOS)
    v = view.sample_view(coletas, locais, fotos)
    assert v.count() == 3
    assert summaries.measurement_means(v).collect()[0]["ph_medio"] == 7.0
    orphans = {r["coleta_id"]: r["motivo"] for r in view.orphan_samples(coletas, locais).collect()}
    assert orphans == {3: "sem_local", 4: "local_desconhecido"}


def test_filters(spark):
    rows = [{"coleta_id": 1, "carac_ph": "Ácido", "local_categoria": "Outros",
             "data_hora": dt.datetime(2024, 1, 9, 23, 59, 59, 999999)},
            {"coleta_id": 2, "carac_ph": "acido", "local_categoria": "Outros",
             "data_hora": dt.datetime(2024, 1, 10)},
            {"coleta_id": 3, "carac_ph": None, "local_categoria": "Anexo I", "data_hora": None}]
    df = enriched_df(spark, rows)
    assert filters.filter_ph_classes(df, []).count() == 0
    assert filters.filter_ph_classes(df, ["Todas", "Ácido"]).count() == 3
    assert [r.coleta_id for r in filters.filter_ph_classes(df, ["Ácido"]).collect()] == [1]
    kept = filters.filter_period(df, dt.date(2024, 1, 5), dt.date(2024, 1, 9)).collect()
    assert [r.coleta_id for r in kept] == [1]
    assert filters.filter_period(df, dt.date(2024, 1, 9), dt.date(2024, 1, 5)).count() == 0
    assert filters.filter_site(df, "Todos").count() == 3
    assert filters.filter_site(df, "Nada").count() == 0


def test_classifications(spark):
    c = coletas_df(spark, [{"coleta_id": i, "turbidez_ntu": t, "carac_ph": p, "temp_agua_c": w}
                           for i, (t, p, w) in enumerate([(100.0, "Neutro", 25.0),
                                                          (100.9, "Ácido", 25.01),
                                                          (101.0, "acido", -127.0),
                                                          (None, None, None),
                                                          (float("nan"), " Neutro", float("nan"))])])
    t = [r["classe_turbidez"] for r in reports.classify_turbidity(c).orderBy("coleta_id").collect()]
    p = [r["classe_ph"] for r in reports.classify_ph(c).orderBy("coleta_id").collect()]
    w = [r["classe_agua"] for r in reports.classify_water_temperature(c).orderBy("coleta_id").collect()]
    assert t == ["Baixa", "Baixa", "Alta", None, None]
    assert p == ["pH Neutro", "pH Ácido", "pH Básico", None, "pH Básico"]
    assert w == ["Temperatura Normal", "Água Aquecida", "Temperatura Normal", None, None]


def test_kpi_text_rounds_exact_binary_value(spark):
    df = enriched_df(spark, [{"coleta_id": 1, "ph": 7.125, "temp_agua_c": 22.25,
                              "temp_ar_c": None, "umidade_ar_perc": 2.675}])
    r = summaries.kpi_report(df).collect()[0]
    assert (r.total, r.ph, r.agua, r.ar) == ("1", "7.12", "22.2°C", "-")
    empty = summaries.kpi_report(df.where(F.lit(False))).collect()[0]
    assert tuple(empty) == ("0", "-", "-", "-", "-")


def test_sample_report_fields(spark):
    df = enriched_df(spark, [{"coleta_id": 7, "data_hora": dt.datetime(2024, 3, 5, 7, 8, 9),
                              "ph": 2.675, "h_ion_conc": 1e-7, "turbidez_ntu": 100.9,
                              "latitude": -15.793421, "longitude": 0.000123,
                              "url_foto": None}])
    r = reports.sample_report(df).collect()[0]
    assert r.id_texto == "#7" and r.data == "05/03/2024" and r.hora == "07:08:09"
    assert r.ph_texto == "2.67" and r.h_texto == "1.00e-07 mol/L"
    assert r.nota == "Sem descrição" and r.turbidez_texto == "100 NTU"
    assert r.coordenadas == "-15.793421, 0.000123"
    assert r.agua_texto is None and r.foto_status == "missing"


def test_labels_and_catalogue(spark):
    long_desc = "Prédio 2 - bebedouro do corredor principal ao lado da escada"
    df = enriched_df(spark, [
        {"coleta_id": 7, "data_hora": dt.datetime(2024, 3, 5, 7, 8), "descricao_local": long_desc,
         "local_categoria": "Prédio 2"},
        {"coleta_id": 123, "data_hora": None, "descricao_local": None, "local_categoria": "Prédio 2"},
        {"coleta_id": 5, "data_hora": None, "descricao_local": "x", "local_categoria": "Anexo II"}])
    labels = {r.coleta_id: r.rotulo for r in ordering.sample_labels(df).collect()}
    assert labels[7] == "  #07 | 05/03/2024 07:08 | Prédio 2 - bebedouro do corredor princip"
    assert labels[123] == "  #123 |  | "
    cat = ordering.sample_catalog(df).orderBy("posicao").collect()
    assert [(r.tipo, r.coleta_id) for r in cat] == [("header", None), ("item", 7), ("item", 123)]
    ordered = ordering.sort_by_site_order(df).orderBy("posicao").collect()
    assert ordered[-1].coleta_id == 5


def test_quartiles_follow_box_plot_rule(spark):
    vals = [1, 2, 3, 4, 5, 6, 7, 100]
    df = spark.createDataFrame([("a", i, float(v)) for i, v in enumerate(vals)],
                               "tipo string, coleta_id bigint, temperatura double")
    box = distributions.box_stats(df, "tipo", "temperatura").collect()[0]
    assert (box.q1, box.mediana, box.q3) == (2.5, 4.5, 6.5)
    assert (box.bigode_inferior, box.bigode_superior) == (1.0, 7.0)
    out = distributions.outliers(df, "tipo", "temperatura").collect()
    assert [r.temperatura for r in out] == [100.0]
    rng = np.random.default_rng(3)
    xs = np.round(rng.normal(20, 5, 501), 1)
    df2 = spark.createDataFrame([("b", float(x)) for x in xs], "g string, v double")
    q = distributions.exact_quantiles(df2, ["g"], "v").collect()[0]
    expect = np.percentile(xs, [25, 50, 75], method="hazen")
    assert np.allclose([q.q1, q.mediana, q.q3], expect)
    single = spark.createDataFrame([("c", 5.0), ("d", 1.0), ("d", 3.0)], "g string, v double")
    got = {r.g: (r.q1, r.mediana, r.q3) for r in distributions.exact_quantiles(single, ["g"], "v").collect()}
    assert got == {"c": (5.0, 5.0, 5.0), "d": (1.0, 2.0, 3.0)}


def test_histogram_edges(spark):
    same = spark.createDataFrame([(3.0,), (3.0,)], "turbidez_ntu double")
    assert [tuple(r) for r in distributions.histogram(same, "turbidez_ntu").collect()] == [(3.0, 4.0, 2)]
    none = spark.createDataFrame([(None,)], "turbidez_ntu double")
    assert distributions.histogram(none, "turbidez_ntu").count() == 0
    edge = spark.createDataFrame([(0.0,), (0.6,), (3.0,)], "turbidez_ntu double")
    bins = {r.bin_inicio: r.contagem for r in distributions.histogram(edge, "turbidez_ntu").collect()}
    assert bins[0.6] == 1 and sum(bins.values()) == 3


def test_temperatures_long_keeps_nulls(spark):
    df = enriched_df(spark, [{"coleta_id": 1, "temp_agua_c": 20.0, "temp_ar_c": None}])
    rows = summaries.temperatures_long(df).collect()
    assert sorted((r.tipo, r.temperatura) for r in rows if r.temperatura is not None) == [("Água", 20.0)]
    assert len(rows) == 2


def test_histogram_skips_nan(spark):
    readings = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (1.0,)], "turbidez_ntu double")
    assert [tuple(r) for r in distributions.histogram(readings, "turbidez_ntu").collect()] == [(1.0, 2.0, 2)]


def test_positions_in_any_bucket(spark):
    """Positions that tie, lie past the end or share a bucket, against a sorted list."""
    rows = sorted((i * 37 % 50 // 5, i) for i in range(100))
    df = spark.createDataFrame(rows, "a int, b int")
    for wanted in ([0], [5, 6, 7, 99], [3, 50, 100, 4000]):
        got = ordering.rows_at(df, wanted, [F.col("a"), F.col("b")], [F.floor(F.col("a") / 3)]).collect()
        assert sorted(map(tuple, got)) == [rows[p] for p in wanted if p < 100]


def test_selections(spark):
    t = dt.datetime(2024, 1, 1)
    df = enriched_df(spark, [
        {"coleta_id": 1, "data_hora": t, "latitude": 1.0, "longitude": 1.0, "descricao_local": "a",
         "local_categoria": "Outros", "carac_ph": "Neutro"},
        {"coleta_id": 2, "data_hora": t + dt.timedelta(days=1), "latitude": 1.0, "longitude": 1.0,
         "descricao_local": "b", "local_categoria": "Outros", "carac_ph": "Neutro"},
        {"coleta_id": 3, "data_hora": t + dt.timedelta(days=2), "latitude": 2.0, "longitude": 2.0,
         "descricao_local": "c", "local_categoria": "Anexo I", "carac_ph": "Ácido"}])
    picked = sorted(r.coleta_id for r in selection.select_rows(df, [0, 2]).collect())
    assert picked == [1, 3]
    assert selection.select_rows(df, [0, 1, 2]).count() == 3
    assert selection.select_map_points(df, [0]).count() == 2
    assert selection.select_map_points(df, [0, 1]).count() == 4
    assert selection.select_map_points(df, [0, 1], dedupe=True).count() == 2
    assert selection.drill_ph_rank(df, 3).count() == 3
    assert [r.coleta_id for r in selection.drill_ph_rank(df, 1).collect()] == [3]
    narrowed = selection.drill_ph_rank(df, 1)
    assert selection.drill_site_rank(df, 0, narrowed).count() == 0


def test_lookup_picks_smallest_link(spark):
    df = enriched_df(spark, [{"coleta_id": 1, "url_foto": "b"}, {"coleta_id": 1, "url_foto": "a"},
                             {"coleta_id": 2, "url_foto": None}, {"coleta_id": 2, "url_foto": "z"}])
    got = {r.coleta_id: r.url_foto for r in selection.lookup_samples(df, [1, 2, 2, 9]).collect()}
    assert got == {1: "a", 2: "z"}


def test_loading_guards(spark, tmp_path):
    empty = coletas_df(spark, [{"coleta_id": 1}]).where(F.lit(False))
    with pytest.raises(tables.SourceError):
        tables.require_rows(empty)
    bad = spark.createDataFrame([(1, "2024-01-01 08:00:00"), (2, "bad")], "coleta_id bigint, data_hora string")
    with pytest.raises(Exception):
        tables.parse_timestamps(bad).collect()
    ok = tables.parse_timestamps(bad.where("coleta_id = 1")).collect()[0]
    assert ok.data_hora == dt.datetime(2024, 1, 1, 8)
    spark.createDataFrame([(1, 2.0)], "local_id bigint, latitude double").write.parquet(str(tmp_path / "locais"))
    with pytest.raises(tables.SourceError):
        tables.read_table(spark, str(tmp_path / "locais"), "locais")


def test_snapshot_refresh_honours_lifetime(spark, tmp_path):
    root = str(tmp_path / "snap")
    now = [1000.0]
    data = [[(1,)]]

    def build():
        return spark.createDataFrame(data[0], "x bigint")

    def clock():
        return now[0]

    assert snapshots.refresh(spark, root, build, 300, clock).count() == 1
    data[0] = [(1,), (2,)]
    now[0] = 1299.0
    assert snapshots.refresh(spark, root, build, 300, clock).count() == 1
    now[0] = 1301.0
    assert snapshots.refresh(spark, root, build, 300, clock).count() == 2


def test_failed_build_keeps_previous_version(spark, tmp_path):
    root = str(tmp_path / "snap")
    first = snapshots.publish(spark.createDataFrame([(1,), (2,)], "x bigint"), root)
    broken = spark.createDataFrame([(1,)], "x bigint").select(
        F.when(F.col("x") == 1, F.raise_error(F.lit("build failed"))).cast("bigint").alias("x"))
    with pytest.raises(Exception):
        snapshots.publish(broken, root)
    current = snapshots.latest_version(spark, root)
    assert current.version == first.version
    assert snapshots.read_version(spark, current).count() == 2
