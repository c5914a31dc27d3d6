"""Jobs on the readings of temperature loggers (``leituras``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydrolens import schemas
from hydrolens.operators import cleaning, loggers
from hydrolens.plans.cleaning import CLEAN_SAMPLES_SQL
from hydrolens.plans.common import sources
from hydrolens.plans.quality import REPEATED_SITES_SQL


def readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The exported readings."""
    return spark.read.schema(schemas.LEITURAS).parquet(f"{source_dir}/leituras.parquet")


USABLE_READINGS_SQL = """
SELECT * FROM leituras WHERE local_id IS NOT NULL AND data_hora IS NOT NULL AND temp_agua_c BETWEEN 0 AND 100"""

SAMPLES_BESIDE_LOGGERS_SQL = f"""
WITH recorded AS (
  SELECT coalesce(s.canonico, r.local_id) AS local_id, r.data_hora AS lida_em, r.leitura_id, r.temp_agua_c AS temp_registrada
  FROM ({USABLE_READINGS_SQL}) r LEFT JOIN ({REPEATED_SITES_SQL}) s ON r.local_id = s.local_id
  WHERE r.local_id IN (SELECT local_id FROM locais)
  QUALIFY row_number() OVER (PARTITION BY coalesce(s.canonico, r.local_id), r.data_hora ORDER BY r.leitura_id DESC) = 1)
SELECT c.coleta_id, c.local_id, c.data_hora, c.temp_agua_c, r.leitura_id, r.lida_em, r.temp_registrada,
  c.temp_agua_c - r.temp_registrada AS diferenca
FROM ({CLEAN_SAMPLES_SQL}) c ASOF JOIN recorded r ON c.local_id = r.local_id AND c.data_hora >= r.lida_em
WHERE c.temp_agua_c IS NOT NULL AND c.data_hora - r.lida_em <= INTERVAL 24 HOUR"""


def sample_logger_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed water temperatures beside what the site's logger had just recorded, to find wrong meters and typing errors."""
    s = sources(spark, source_dir)
    return loggers.sample_check(cleaning.clean_samples(s.coletas, s.locais), s.locais, readings(spark, source_dir))


LOGGER_STRETCHES_SQL = f"""
SELECT *, horas > 8 * intervalo AS calado FROM (
  SELECT u.local_id, u.data_hora AS inicio, u.temp_agua_c AS temp_inicio, lead(u.data_hora) OVER logger AS fim,
    lead(u.temp_agua_c) OVER logger AS temp_fim, m.intervalo, u.leitura_id, lead(u.leitura_id) OVER logger AS leitura_fim,
    epoch(coalesce(lead(u.data_hora) OVER logger,
                   (SELECT max(data_hora) FROM leituras WHERE local_id IS NOT NULL)) - u.data_hora) / 3600 AS horas
  FROM ({USABLE_READINGS_SQL}) u JOIN (
    SELECT local_id, epoch(max(data_hora) - min(data_hora)) / 3600 / (count(*) - 1) AS intervalo
    FROM ({USABLE_READINGS_SQL}) GROUP BY local_id HAVING min(data_hora) < max(data_hora)) m ON u.local_id = m.local_id
  WINDOW logger AS (PARTITION BY u.local_id ORDER BY u.data_hora, u.leitura_id))"""

LOGGER_SILENCES_SQL = f"""
SELECT s.local_id, inicio, fim, horas, (
  SELECT count(*) FROM leituras r WHERE r.local_id = s.local_id AND NOT coalesce(r.temp_agua_c BETWEEN 0 AND 100, false)
    AND (r.data_hora, r.leitura_id) > (s.inicio, s.leitura_id)
    AND (s.fim IS NULL OR (r.data_hora, r.leitura_id) < (s.fim, s.leitura_fim))) AS inuteis, intervalo
FROM ({LOGGER_STRETCHES_SQL}) s WHERE calado"""


def logger_silences(spark: SparkSession, source_dir: str) -> DataFrame:
    """When loggers gave nothing usable for much longer than usual, and which still don't, to send someone there."""
    return loggers.silences(readings(spark, source_dir))


WARM_HOURS_SQL = f"""
WITH months AS (
  SELECT *, unnest(generate_series(date_trunc('month', inicio), date_trunc('month', fim), INTERVAL 1 MONTH)) AS m
  FROM ({LOGGER_STRETCHES_SQL}) WHERE fim > inicio AND NOT calado),
cut AS (SELECT *, greatest(inicio, m) AS s, least(fim, m + INTERVAL 1 MONTH) AS e FROM months),
parts AS (
  SELECT local_id, m, epoch(e - s) / 3600 AS h,
    temp_inicio + (temp_fim - temp_inicio) * epoch(s - inicio) / epoch(fim - inicio) AS a,
    temp_inicio + (temp_fim - temp_inicio) * epoch(e - inicio) / epoch(fim - inicio) AS b
  FROM cut WHERE e > s)
SELECT local_id, CAST(m AS DATE) AS mes, sum(h) AS horas,
  sum(h * CASE WHEN a = b THEN (a BETWEEN 25 AND 45)::INT
    ELSE greatest(0, least(greatest(a, b), 45) - greatest(least(a, b), 25)) / abs(b - a) END) AS horas_mornas,
  sum(h * (a + b) / 2) / sum(h) AS media_c
FROM parts GROUP BY local_id, m"""


def warm_water_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long each site's water was warm enough for Legionella to grow, by month."""
    return loggers.warm_hours(readings(spark, source_dir))


def logger_temperature_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Water temperatures of the coming weeks at each site with a logger, with the error measured on the last months."""
    return loggers.temperature_forecast(readings(spark, source_dir))
