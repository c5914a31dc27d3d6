"""Streaming jobs on small made-up arrivals, written as files one after another."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from hydrolens import schemas
from hydrolens.streaming import jobs as streams
from tests.test_edge_cases import coletas_df


def _arrive(spark, rows, folder):
    coletas_df(spark, rows).coalesce(1).write.parquet(folder)


def test_sample_waits_for_its_site(spark, tmp_path):
    landing, sites, photos = tmp_path / "landing", tmp_path / "locais", tmp_path / "fotos"
    spark.createDataFrame([(1, 1.0, 1.0, "a")], schemas.LOCAIS).write.parquet(str(sites / "p0"))
    spark.createDataFrame([(10, "u")], schemas.FOTOS).write.parquet(str(photos / "p0"))
    _arrive(spark, [{"coleta_id": 10, "local_id": 1}, {"coleta_id": 11, "local_id": 2},
                    {"coleta_id": 12, "local_id": None}], str(landing / "c0"))

    def run():
        streams.run_to_end(streams.sample_view_stream(
            spark, f"{landing}/*", f"{sites}/*", f"{photos}/*", str(tmp_path / "out"),
            str(tmp_path / "ckpt"), files_per_batch=1))

    run()
    assert [r.coleta_id for r in streams.read_sample_view(spark, str(tmp_path / "out")).collect()] == [10]
    spark.createDataFrame([(2, 2.0, 2.0, "b")], schemas.LOCAIS).write.parquet(str(sites / "p1"))
    spark.createDataFrame([(10, "v")], schemas.FOTOS).write.parquet(str(photos / "p1"))
    _arrive(spark, [{"coleta_id": 13, "local_id": 1}], str(landing / "c1"))
    run()
    out = streams.read_sample_view(spark, str(tmp_path / "out"))
    assert sorted((r.coleta_id, r.url_foto) for r in out.collect()) == [
        (10, "u"), (10, "v"), (11, None), (13, None)]


def test_new_sites_and_photos_need_no_new_sample(spark, tmp_path):
    landing, sites, photos = tmp_path / "landing", tmp_path / "locais", tmp_path / "fotos"
    spark.createDataFrame([(1, 1.0, 1.0, "a")], schemas.LOCAIS).write.parquet(str(sites / "p0"))
    spark.createDataFrame([(11, "u")], schemas.FOTOS).write.parquet(str(photos / "p0"))
    _arrive(spark, [{"coleta_id": 10, "local_id": 1}, {"coleta_id": 11, "local_id": 2}], str(landing / "c0"))

    def rows():
        streams.run_to_end(streams.sample_view_stream(spark, f"{landing}/*", f"{sites}/*", f"{photos}/*",
                                                      str(tmp_path / "out"), str(tmp_path / "ckpt")))
        return sorted((r.coleta_id, r.url_foto) for r in streams.read_sample_view(spark, str(tmp_path / "out")).collect())

    assert rows() == [(10, None)]
    spark.createDataFrame([(2, 2.0, 2.0, "b")], schemas.LOCAIS).write.parquet(str(sites / "p1"))
    assert rows() == [(10, None), (11, "u")]
    # the photo of a sample that was written before changes while another sample arrives
    spark.createDataFrame([(11, "v")], schemas.FOTOS).write.parquet(str(photos / "p1"))
    _arrive(spark, [{"coleta_id": 12, "local_id": 1}], str(landing / "c1"))
    assert rows() == rows() == [(10, None), (11, "u"), (11, "v"), (12, None)]


def test_each_load_is_merged_once(spark, tmp_path, monkeypatch):
    merges, merge_view = [], streams.maintenance.merge_view
    monkeypatch.setattr(streams.maintenance, "merge_view", lambda *tables: merges.append(merge_view(*tables)))
    spark.createDataFrame([(1, 1.0, 1.0, "a")], schemas.LOCAIS).write.parquet(str(tmp_path / "locais"))
    spark.createDataFrame([], schemas.FOTOS).write.parquet(str(tmp_path / "fotos"))
    for i in range(2):
        _arrive(spark, [{"coleta_id": i, "local_id": 1}], str(tmp_path / f"landing/c{i}"))
        for _ in ("new samples", "none"):
            streams.run_to_end(streams.sample_view_stream(spark, f"{tmp_path}/landing/*", f"{tmp_path}/locais",
                                                          f"{tmp_path}/fotos", f"{tmp_path}/out", f"{tmp_path}/ckpt"))
    assert merges == [[0], [], [0], []]


def test_new_photos_show_though_new_samples_cannot_be_read(spark, tmp_path):
    """The unreadable file is made up for the test."""
    spark.createDataFrame([(1, 1.0, 1.0, "a")], schemas.LOCAIS).write.parquet(str(tmp_path / "locais"))
    spark.createDataFrame([(1, "u")], schemas.FOTOS).write.parquet(str(tmp_path / "fotos/p0"))
    _arrive(spark, [{"coleta_id": 1, "local_id": 1}], str(tmp_path / "landing/c0"))

    def run():
        streams.run_to_end(streams.sample_view_stream(spark, f"{tmp_path}/landing/*", f"{tmp_path}/locais",
                                                      f"{tmp_path}/fotos/*", f"{tmp_path}/out", f"{tmp_path}/ckpt"))

    run()
    spark.createDataFrame([(1, "v")], schemas.FOTOS).write.parquet(str(tmp_path / "fotos/p1"))
    (tmp_path / "landing/c1").mkdir()
    (tmp_path / "landing/c1/broken.parquet").write_text("not a table")
    with pytest.raises(StreamingQueryException):
        run()
    assert sorted(r.url_foto for r in streams.read_sample_view(spark, f"{tmp_path}/out").collect()) == ["u", "v"]


def _late_rows(spark, tmp_path, cuts):
    base = dt.datetime(2024, 1, 20)
    times = [base, base + dt.timedelta(days=3), base - dt.timedelta(days=5), None,
             base + dt.timedelta(days=20), base + dt.timedelta(days=10), base + dt.timedelta(days=14)]
    rows = [{"coleta_id": i + 1, "data_hora": t} for i, t in enumerate(times)]
    landing = tmp_path / f"landing{len(cuts)}"
    for k, (lo, hi) in enumerate(cuts):
        _arrive(spark, rows[lo:hi], str(landing / f"c{k}"))
    root = str(tmp_path / f"daily{len(cuts)}")
    streams.run_to_end(streams.daily_counts_stream(spark, f"{landing}/*", root, f"{root}/ckpt",
                                                   max_delay_days=7, files_per_batch=1))
    late = {r.coleta_id: r.motivo for r in streams.late_rows_result(spark, root).collect()}
    days = {r.dia: r.amostras for r in streams.daily_counts_result(spark, root).collect()}
    closed = {r.dia: r.amostras for r in streams.read_batches(spark, f"{root}/closed").collect()}
    # latest time 9 Feb, so days before 2 Feb can no longer receive on-time rows
    assert closed == {d: n for d, n in days.items() if d < dt.date(2024, 2, 2)}
    return late, days


def test_lateness_does_not_depend_on_batching(spark, tmp_path):
    one = _late_rows(spark, tmp_path, [(0, 7)])
    many = _late_rows(spark, tmp_path, [(0, 2), (2, 5), (5, 7)])
    assert one == many
    late, days = one
    # row 3 (15 Jan) is 8 days before the latest earlier time (23 Jan); row 6 (30 Jan)
    # is 10 days before 9 Feb; row 7 (3 Feb) is only 6 days before it
    assert late == {3: "atrasada", 4: "sem_data", 6: "atrasada"}
    assert sum(days.values()) == 4


def test_dedupe_keeps_first_entry(spark, tmp_path):
    landing = tmp_path / "landing"
    same = {"local_id": 1, "ph": 7.0, "carac_ph": None}
    _arrive(spark, [{"coleta_id": 2, **same}, {"coleta_id": 1, **same}], str(landing / "c0"))
    _arrive(spark, [{"coleta_id": 3, **same}, {"coleta_id": 4, "local_id": 1, "ph": 7.5}],
            str(landing / "c1"))
    root = str(tmp_path / "dedupe")
    streams.run_to_end(streams.dedupe_samples_stream(spark, f"{landing}/*", root, f"{root}/ckpt",
                                                     files_per_batch=1))
    kept = streams.read_batches(spark, f"{root}/kept").select("coleta_id")
    assert sorted(r.coleta_id for r in kept.collect()) == [1, 4]


def test_dedupe_keeps_values_exactly(spark, tmp_path):
    """A zero keeps the sign of the first entry, though both signs are equal."""
    _arrive(spark, [{"coleta_id": 1, "ph": 7.0, "temp_ar_c": -0.0}, {"coleta_id": 2, "ph": 7.0, "temp_ar_c": 0.0},
                    {"coleta_id": 3, "ph": -0.0, "temp_ar_c": 0.0}], str(tmp_path / "landing" / "c0"))
    root = str(tmp_path / "dedupe")
    streams.run_to_end(streams.dedupe_samples_stream(spark, f"{tmp_path}/landing/*", root, f"{root}/ckpt"))
    kept = streams.read_batches(spark, f"{root}/kept").collect()
    assert sorted((r.coleta_id, str(r.ph), str(r.temp_ar_c)) for r in kept) == [(1, "7.0", "-0.0"), (3, "-0.0", "0.0")]


def test_dedupe_does_not_read_again_what_it_passed_on(spark, tmp_path, monkeypatch):
    """Loads with new samples, with repeats only and without rows, each after a restart."""
    root, read, parquet = str(tmp_path / "dedupe"), [], DataFrameReader.parquet
    monkeypatch.setattr(DataFrameReader, "parquet", lambda self, *paths: read.extend(paths) or parquet(self, *paths))
    same = {"local_id": None, "ph": 7.0}
    for i, rows in enumerate([[{"coleta_id": 1, **same}, {"coleta_id": 2, "ph": 8.0}], [{"coleta_id": 3, **same}], [],
                              [{"coleta_id": 4, **same}, {"coleta_id": 5, "ph": 9.0}]]):
        _arrive(spark, rows, str(tmp_path / f"landing/c{i}"))
        streams.run_to_end(streams.dedupe_samples_stream(spark, f"{tmp_path}/landing/*", root, f"{root}/ckpt"))
    assert read and not [path for path in read if "/kept" in path]
    assert sorted(r.coleta_id for r in streams.read_batches(spark, f"{root}/kept").collect()) == [1, 2, 5]


def test_running_counts_survive_restart(spark, tmp_path):
    landing, sites = tmp_path / "landing", tmp_path / "locais"
    spark.createDataFrame([(1, 1.0, 1.0, "Anexo 3"), (2, 1.0, 1.0, None)],
                          schemas.LOCAIS).write.parquet(str(sites))
    _arrive(spark, [{"coleta_id": 1, "local_id": 1}, {"coleta_id": 2, "local_id": 2}], str(landing / "c0"))

    def run():
        streams.run_to_end(streams.site_counts_stream(spark, f"{landing}/*", str(sites),
                                                      str(tmp_path / "out"), str(tmp_path / "ckpt"),
                                                      files_per_batch=1))

    run()
    _arrive(spark, [{"coleta_id": 3, "local_id": 1}, {"coleta_id": 4, "local_id": 9}], str(landing / "c1"))
    run()
    got = {r.local_categoria: r.amostras for r in streams.read_latest(spark, str(tmp_path / "out")).collect()}
    assert got == {"Anexo III": 2, "Outros": 1}
