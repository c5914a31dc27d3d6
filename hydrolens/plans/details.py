"""Jobs of the sample detail page: ordering, catalogue, lookup, classes and report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolens.operators import ordering, reports, selection, view
from hydrolens.plans.common import (ENRICHED_COLUMNS_SQL, ENRICHED_SQL, SAMPLES_SQL, UNKNOWN_IDS,
                                    enriched, output_root, samples, sources)
from hydrolens.sources import indexed, snapshots

NEWEST_FIRST_POSITIONS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY data_hora DESC NULLS LAST, coleta_id,
                                      url_foto NULLS LAST) - 1 AS posicao
FROM ({ENRICHED_SQL})"""


def newest_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """The enriched view numbered newest first."""
    s = sources(spark, source_dir)
    return view.numbered_view(s.coletas, s.locais, s.fotos, ordering.newest_first)


_SITE_RANK_SQL = """CASE local_categoria WHEN 'Prédio 1' THEN 1 WHEN 'Prédio 2' THEN 2
  WHEN 'Anexo I' THEN 3 WHEN 'Anexo III' THEN 4 WHEN 'Anexo IV' THEN 5 WHEN 'Outros' THEN 6 END"""

SITE_ORDER_POSITIONS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY {_SITE_RANK_SQL} NULLS LAST, coleta_id,
                                      url_foto NULLS LAST) - 1 AS posicao
FROM ({ENRICHED_SQL})"""


def sort_by_site_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """The enriched view numbered in the business order of site categories."""
    s = sources(spark, source_dir)
    return view.numbered_view(s.coletas, s.locais, s.fotos, ordering.sort_by_site_order)


_LABEL_SQL = """'  #' || printf('%02d', coleta_id) || ' | '
  || coalesce(strftime(data_hora, '%d/%m/%Y %H:%M'), '') || ' | '
  || coalesce(substring(descricao_local, 1, 40), '')"""

CATALOGUE_LABELS_SQL = f"SELECT coleta_id, {_LABEL_SQL} AS rotulo FROM ({ENRICHED_SQL})"


def sample_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue label of every enriched-view row."""
    return ordering.sample_labels(enriched(spark, source_dir))


CATALOGUE_SQL = f"""
WITH i AS (SELECT {_SITE_RANK_SQL} AS rk, local_categoria AS categoria, 1 AS kind,
                  'item' AS tipo, coleta_id, {_LABEL_SQL} AS texto
           FROM ({ENRICHED_SQL}) WHERE {_SITE_RANK_SQL} IS NOT NULL),
h AS (SELECT DISTINCT rk, categoria, 0 AS kind, 'header' AS tipo, CAST(NULL AS BIGINT) AS coleta_id,
             '━━━━━━ ' || categoria || ' ━━━━━━' AS texto FROM i),
u AS (SELECT * FROM h UNION ALL SELECT * FROM i)
SELECT row_number() OVER (ORDER BY rk, kind, coleta_id NULLS FIRST) - 1 AS posicao,
  categoria, tipo, coleta_id, texto FROM u"""


def sample_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """The browsing list of samples under category headers."""
    return ordering.sample_catalog(enriched(spark, source_dir))


SAMPLE_LOOKUP_SQL = f"SELECT {ENRICHED_COLUMNS_SQL} FROM ({SAMPLES_SQL})"


def lookup_samples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up every sample id of ``coletas`` plus ids that do not exist."""
    s = sources(spark, source_dir)
    ids = s.coletas.select("coleta_id").unionByName(
        spark.createDataFrame([(i,) for i in UNKNOWN_IDS], "coleta_id bigint"))
    return selection.lookup_samples(view.enriched_view(s.coletas, s.locais, s.fotos), ids)


NEWEST_RECORDS_SQL = f"""
SELECT {ENRICHED_COLUMNS_SQL} FROM ({SAMPLES_SQL}) WHERE data_hora IS NOT NULL
ORDER BY data_hora DESC, coleta_id DESC LIMIT 10"""


def newest_sample_records(spark: SparkSession, source_dir: str, newest: int = 10) -> DataFrame:
    """The view rows of the newest samples, as the detail page opens with.

    The view is published in order of its ids with an index.  The newest ids
    come from two of its columns, and their rows from the row groups that hold them.
    """
    s, root = sources(spark, source_dir), output_root(spark, source_dir, "indexed_view")
    rows = view.enrich_samples(view.sample_view_by_id(s.coletas, s.locais, s.fotos, in_order=True))
    indexed.publish_indexed(rows, root, "coleta_id", in_ranges=True)
    times = snapshots.read_version(spark, snapshots.latest_version(spark, root)).where("data_hora IS NOT NULL")
    ids = (times.select("data_hora", "coleta_id").distinct()
           .orderBy(F.desc("data_hora"), F.desc("coleta_id")).limit(newest).collect())
    return selection.first_row_per_sample(
        indexed.find_rows(spark, root, "coleta_id", [r["coleta_id"] for r in ids])).select(*times.columns)


TURBIDITY_CLASSES_SQL = """
SELECT coleta_id, turbidez_ntu,
  CASE WHEN turbidez_ntu IS NULL THEN NULL WHEN trunc(turbidez_ntu) > 100 THEN 'Alta'
       ELSE 'Baixa' END AS classe_turbidez,
  CASE WHEN turbidez_ntu IS NULL THEN NULL WHEN trunc(turbidez_ntu) > 100 THEN 'Turbidez Alta'
       ELSE 'Turbidez Normal' END AS status_turbidez
FROM coletas"""


def classify_turbidity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Turbidity class of every sample."""
    return reports.classify_turbidity(sources(spark, source_dir).coletas)


PH_BADGES_SQL = """
SELECT coleta_id, carac_ph,
  CASE WHEN carac_ph IS NULL THEN NULL WHEN carac_ph = 'Neutro' THEN 'pH Neutro'
       WHEN carac_ph = 'Ácido' THEN 'pH Ácido' ELSE 'pH Básico' END AS classe_ph
FROM coletas"""


def classify_ph(spark: SparkSession, source_dir: str) -> DataFrame:
    """pH badge of every sample."""
    return reports.classify_ph(sources(spark, source_dir).coletas)


WATER_TEMPERATURE_CLASSES_SQL = """
SELECT coleta_id, temp_agua_c,
  CASE WHEN temp_agua_c IS NULL THEN NULL WHEN temp_agua_c > 25 THEN 'Água Aquecida'
       ELSE 'Temperatura Normal' END AS classe_agua
FROM coletas"""


def classify_water_temperature(spark: SparkSession, source_dir: str) -> DataFrame:
    """Heated-water flag of every sample."""
    return reports.classify_water_temperature(sources(spark, source_dir).coletas)


SAMPLE_RECORDS_SQL = f"""
WITH s AS ({SAMPLES_SQL}),
r AS (SELECT *, nullif(CASE
      WHEN contains(url_foto, 'drive.google.com') AND contains(url_foto, 'id=')
        THEN split_part(split_part(url_foto, 'id=', 2), '&', 1)
      WHEN contains(url_foto, 'drive.google.com') AND contains(url_foto, '/d/')
        THEN split_part(split_part(url_foto, '/d/', 2), '/', 1) END, '') AS fid FROM s)
SELECT coleta_id, '#' || CAST(coleta_id AS VARCHAR) AS id_texto,
  strftime(data_hora, '%d/%m/%Y') AS data, strftime(data_hora, '%H:%M:%S') AS hora,
  local_categoria, descricao_local, carac_ph,
  CAST(latitude AS VARCHAR) || ', ' || CAST(longitude AS VARCHAR) AS coordenadas,
  coalesce(descricao_amostra, 'Sem descrição') AS nota,
  printf('%.2f', ph) AS ph_texto,
  printf('%.1f', temp_agua_c) || ' °C' AS agua_texto,
  printf('%.1f', temp_ar_c) || ' °C' AS ar_texto,
  printf('%.1f', ponto_orvalho_c) || ' °C' AS orvalho_texto,
  printf('%.1f', umidade_ar_perc) || ' %' AS umidade_texto,
  CAST(CAST(trunc(turbidez_ntu) AS BIGINT) AS VARCHAR) || ' NTU' AS turbidez_texto,
  printf('%.2e', h_ion_conc) || ' mol/L' AS h_texto,
  printf('%.2e', oh_ion_conc) || ' mol/L' AS oh_texto,
  CASE WHEN turbidez_ntu IS NULL THEN NULL WHEN trunc(turbidez_ntu) > 100 THEN 'Alta'
       ELSE 'Baixa' END AS classe_turbidez,
  CASE WHEN turbidez_ntu IS NULL THEN NULL WHEN trunc(turbidez_ntu) > 100 THEN 'Turbidez Alta'
       ELSE 'Turbidez Normal' END AS status_turbidez,
  CASE WHEN carac_ph IS NULL THEN NULL WHEN carac_ph = 'Neutro' THEN 'pH Neutro'
       WHEN carac_ph = 'Ácido' THEN 'pH Ácido' ELSE 'pH Básico' END AS classe_ph,
  CASE WHEN temp_agua_c IS NULL THEN NULL WHEN temp_agua_c > 25 THEN 'Água Aquecida'
       ELSE 'Temperatura Normal' END AS classe_agua,
  fid AS foto_id,
  'https://drive.google.com/thumbnail?id=' || fid || '&sz=w500' AS foto_miniatura,
  CASE WHEN fid IS NOT NULL THEN 'https://drive.google.com/file/d/' || fid || '/view'
       ELSE url_foto END AS foto_link,
  CASE WHEN url_foto IS NULL THEN 'missing' WHEN fid IS NOT NULL THEN 'ok'
       ELSE 'invalid' END AS foto_status
FROM r"""


def sample_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The detail record of every sample in the view."""
    return reports.sample_records(samples(spark, source_dir))
