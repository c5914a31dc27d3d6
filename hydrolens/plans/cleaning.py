"""Jobs that clean the raw tables, and jobs on the clean samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydrolens.operators import cleaning, episodes, nearby, notes, shifts
from hydrolens.plans.common import output_root, sources
from hydrolens.plans.quality import REPEATED_SAMPLE_ENTRIES_SQL, REPEATED_SITES_SQL
from hydrolens.sources import snapshots

CLEAN_SAMPLES_SQL = f"""
SELECT c.coleta_id, coalesce(s.canonico, c.local_id) AS local_id, c.data_hora, c.descricao_amostra,
  CASE WHEN ph BETWEEN 0 AND 14 THEN ph END AS ph,
  CASE regexp_replace(lower(strip_accents(carac_ph)), '^\\s+|\\s+$', '', 'g')
    WHEN 'acido' THEN 'Ácido' WHEN 'neutro' THEN 'Neutro' WHEN 'basico' THEN 'Básico' END AS carac_ph,
  CASE WHEN turbidez_ntu >= 0 THEN turbidez_ntu END AS turbidez_ntu,
  CASE WHEN temp_agua_c BETWEEN 0 AND 100 THEN temp_agua_c END AS temp_agua_c, temp_ar_c,
  CASE WHEN umidade_ar_perc BETWEEN 0 AND 100 THEN umidade_ar_perc END AS umidade_ar_perc,
  CASE WHEN ph < 0 OR ph > 14 THEN NULL ELSE h_ion_conc END AS h_ion_conc,
  CASE WHEN ph < 0 OR ph > 14 THEN NULL ELSE oh_ion_conc END AS oh_ion_conc,
  CASE WHEN umidade_ar_perc < 0 OR umidade_ar_perc > 100 THEN NULL ELSE ponto_orvalho_c END AS ponto_orvalho_c,
  coalesce(f.links, 0) AS links_foto
FROM coletas c LEFT JOIN ({REPEATED_SITES_SQL}) s ON c.local_id = s.local_id
LEFT JOIN (SELECT coalesce(r.original_id, p.coleta_id) AS coleta_id, count(DISTINCT url_foto) AS links
           FROM fotos p LEFT JOIN ({REPEATED_SAMPLE_ENTRIES_SQL}) r ON p.coleta_id = r.coleta_id
           GROUP BY 1) f ON c.coleta_id = f.coleta_id
WHERE EXISTS (SELECT 1 FROM locais l WHERE l.local_id = c.local_id)
  AND NOT EXISTS (SELECT 1 FROM ({REPEATED_SAMPLE_ENTRIES_SQL}) r WHERE r.coleta_id = c.coleta_id)"""


def clean_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean samples; sites, photos, removed rows and blanked values are published with them."""
    s = sources(spark, source_dir)
    tables = cleaning.clean_tables(s.coletas, s.locais, s.fotos)
    version = snapshots.publish_all(vars(tables), output_root(spark, source_dir, "clean"))
    return snapshots.read_table(spark, version, "coletas")


#: Each clean sample with a time, once for every warning that its readings can decide.
JUDGED_SAMPLES_SQL = f"""
SELECT local_id, coleta_id, data_hora, descricao_amostra, unnest([
  {{'alerta': 'pH Ácido', 'avisou': carac_ph = 'Ácido'}},
  {{'alerta': 'Turbidez Alta', 'avisou': trunc(turbidez_ntu) > 100}},
  {{'alerta': 'Água Aquecida', 'avisou': temp_agua_c > 25}}], recursive := true)
FROM ({CLEAN_SAMPLES_SQL})"""

ALERT_EPISODES_SQL = f"""
WITH numbered AS (
  SELECT *, row_number() OVER site AS n, lead(data_hora) OVER site AS seguinte
  FROM ({JUDGED_SAMPLES_SQL}) WHERE avisou IS NOT NULL AND data_hora IS NOT NULL
  WINDOW site AS (PARTITION BY local_id, alerta ORDER BY data_hora, coleta_id)),
raised AS (
  SELECT *, n - row_number() OVER (PARTITION BY local_id, alerta ORDER BY n) AS run FROM numbered WHERE avisou)
SELECT local_id, alerta, arg_min(coleta_id, n) AS primeira_coleta, min(data_hora) AS inicio, max(data_hora) AS fim,
  count(*) AS amostras, arg_max_null(seguinte, n) AS normalizado_em
FROM raised GROUP BY local_id, alerta, run"""


def site_alert_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each site's samples raised a warning without a break, and when that ended."""
    s = sources(spark, source_dir)
    return episodes.alert_episodes(cleaning.clean_samples(s.coletas, s.locais))


PH_SHIFTS_SQL = f"""
WITH numbered AS (
  SELECT local_id, coleta_id, data_hora, ph, row_number() OVER seq - 1 AS i, count(*) OVER site AS n,
    avg(ph) OVER site AS m, ph - avg(ph) OVER site AS d
  FROM ({CLEAN_SAMPLES_SQL}) WHERE ph IS NOT NULL AND data_hora IS NOT NULL
  WINDOW site AS (PARTITION BY local_id), seq AS (PARTITION BY local_id ORDER BY data_hora, coleta_id)),
summed AS (
  SELECT *, sum(d) OVER (PARTITION BY local_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS c,
    sum(d * d) OVER (PARTITION BY local_id) AS total, min(ph) OVER (PARTITION BY local_id) < max(ph) OVER (PARTITION BY local_id) AS varies
  FROM numbered),
rated AS (SELECT *, c * c / i + c * c / (n - i) AS gain FROM summed WHERE varies AND i >= 10 AND n - i >= 10),
best AS (SELECT *, max(gain) OVER (PARTITION BY local_id) AS top FROM rated)
SELECT local_id, arg_min(coleta_id, i) AS primeira_coleta, arg_min(data_hora, i) AS mudou_em, min(i) AS amostras_antes,
  arg_min(n - i, i) AS amostras_depois, arg_min(m + c / i, i) AS ph_antes, arg_min(m - c / (n - i), i) AS ph_depois,
  arg_min(gain / total, i) AS explicado
FROM best WHERE gain >= top - 1e-9 * total GROUP BY local_id"""


def site_ph_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each site's pH moved most, as after a filter change or when a meter drifts."""
    s = sources(spark, source_dir)
    return shifts.ph_shifts(cleaning.clean_samples(s.coletas, s.locais))


NOTE_WORDS_SQL = f"""
WITH judged AS (SELECT * FROM ({JUDGED_SAMPLES_SQL}) WHERE avisou IS NOT NULL AND descricao_amostra IS NOT NULL),
words AS (
  SELECT alerta, avisou, unnest(list_distinct(regexp_extract_all(
    lower(regexp_replace(strip_accents(descricao_amostra), '\\p{{M}}+', '', 'g')), '\\p{{L}}+'))) AS palavra FROM judged)
SELECT alerta, palavra, count(*) AS amostras, count(*) FILTER (avisou) AS com_alerta, avg(avisou::INT) AS taxa,
  any_value(taxa_geral) AS taxa_geral
FROM words JOIN (SELECT alerta, avg(avisou::INT) AS taxa_geral FROM judged GROUP BY alerta) USING (alerta)
GROUP BY alerta, palavra"""


def note_words_by_warning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which words in technicians' notes go with each warning, to learn what they see when the water is bad."""
    s = sources(spark, source_dir)
    return notes.words_by_warning(cleaning.clean_samples(s.coletas, s.locais))


NEIGHBOUR_TEMPERATURES_SQL = f"""
WITH near AS (
  SELECT a.local_id, b.local_id AS other FROM locais a JOIN locais b ON a.local_id <> b.local_id
  WHERE 2 * 6371008.8 * asin(least(1, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= 100),
clean AS MATERIALIZED (SELECT * FROM ({CLEAN_SAMPLES_SQL}) WHERE data_hora IS NOT NULL AND temp_agua_c IS NOT NULL),
listed AS (
  SELECT s.coleta_id, any_value(s.temp_agua_c) AS temp_agua_c, count(*) AS n, list_sort(list(o.temp_agua_c)) AS x
  FROM clean s JOIN near USING (local_id) JOIN clean o ON o.local_id = near.other
    AND o.data_hora BETWEEN s.data_hora - INTERVAL 24 HOUR AND s.data_hora + INTERVAL 24 HOUR
  GROUP BY s.coleta_id)
SELECT coleta_id, temp_agua_c, n AS vizinhas, (x[(n + 1) // 2] + x[n // 2 + 1]) / 2 AS mediana_vizinhas,
  temp_agua_c - (x[(n + 1) // 2] + x[n // 2 + 1]) / 2 AS diferenca
FROM listed"""


def neighbour_temperature_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Water temperatures beside those taken nearby within a day, to tell a faulty meter from warm water."""
    s = sources(spark, source_dir)
    return nearby.neighbour_temperatures(cleaning.clean_samples(s.coletas, s.locais), s.locais)
