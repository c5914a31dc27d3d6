"""Data-quality jobs; the quarantining ones also write their rows as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydrolens.operators import quality, reports, view
from hydrolens.plans.common import output_root, sources
from hydrolens.sources import snapshots

UNKNOWN_SITE_SAMPLES_SQL = """
SELECT coleta_id, local_id,
  CASE WHEN local_id IS NULL THEN 'sem_local' ELSE 'local_desconhecido' END AS motivo
FROM coletas c
WHERE local_id IS NULL OR NOT EXISTS (SELECT 1 FROM locais l WHERE l.local_id = c.local_id)"""


def orphan_samples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Samples without a known site, written to their own table."""
    s = sources(spark, source_dir)
    return snapshots.publish_and_read(view.orphan_samples(s.coletas, s.locais),
                                      output_root(spark, source_dir, "orphan_samples"))


UNKNOWN_SAMPLE_PHOTOS_SQL = """
SELECT coleta_id, url_foto, count(*) AS linhas FROM fotos f
WHERE NOT EXISTS (SELECT 1 FROM coletas c WHERE c.coleta_id = f.coleta_id)
GROUP BY coleta_id, url_foto"""


def orphan_photos(spark: SparkSession, source_dir: str) -> DataFrame:
    """Photo rows of unknown samples, counted per (id, link), written to their own table."""
    s = sources(spark, source_dir)
    return snapshots.publish_and_read(view.orphan_photos(s.coletas, s.fotos),
                                      output_root(spark, source_dir, "orphan_photos"))


REPEATED_PHOTO_ROWS_SQL = """
SELECT coleta_id, url_foto, count(*) AS linhas FROM fotos
GROUP BY coleta_id, url_foto HAVING count(*) >= 2"""


def duplicate_photo_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """(sample, link) pairs registered more than once."""
    return quality.duplicate_photo_rows(sources(spark, source_dir).fotos)


REPEATED_SAMPLE_ENTRIES_SQL = """
WITH g AS (
  SELECT coleta_id, min(coleta_id) OVER (PARTITION BY local_id, data_hora, descricao_amostra, ph,
    carac_ph, turbidez_ntu, temp_agua_c, temp_ar_c, umidade_ar_perc, h_ion_conc, oh_ion_conc,
    ponto_orvalho_c) AS original_id
  FROM coletas)
SELECT coleta_id, original_id FROM g WHERE coleta_id <> original_id"""


def duplicate_sample_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Later copies of samples typed in twice, with the first copy's id."""
    return quality.duplicate_sample_entries(sources(spark, source_dir).coletas)


REPEATED_SITES_SQL = """
WITH k AS (
  SELECT local_id, min(local_id) OVER (PARTITION BY latitude, longitude,
    lower(regexp_replace(descricao_local, '^\\s+|\\s+$', '', 'g'))) AS canonico
  FROM locais WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT local_id, canonico FROM k WHERE local_id <> canonico"""


def duplicate_sites(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sites registered twice under a new id."""
    return quality.duplicate_sites(sources(spark, source_dir).locais)


UNUSABLE_PHOTO_LINKS_SQL = """
WITH r AS (
  SELECT coleta_id, url_foto,
    nullif(CASE
      WHEN contains(url_foto, 'drive.google.com') AND contains(url_foto, 'id=')
        THEN split_part(split_part(url_foto, 'id=', 2), '&', 1)
      WHEN contains(url_foto, 'drive.google.com') AND contains(url_foto, '/d/')
        THEN split_part(split_part(url_foto, '/d/', 2), '/', 1) END, '') AS fid
  FROM fotos)
SELECT coleta_id, url_foto, CASE WHEN url_foto IS NULL THEN 'missing' ELSE 'invalid' END AS foto_status
FROM r WHERE fid IS NULL"""


def invalid_photo_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Photo rows whose link yields no file id, written to their own table."""
    return snapshots.publish_and_read(reports.invalid_photo_links(sources(spark, source_dir).fotos),
                                      output_root(spark, source_dir, "invalid_photo_links"))


IMPOSSIBLE_READINGS_SQL = """
SELECT coleta_id, 'ph' AS regra, ph AS valor FROM coletas WHERE ph < 0 OR ph > 14
UNION ALL SELECT coleta_id, 'umidade', umidade_ar_perc FROM coletas
  WHERE umidade_ar_perc < 0 OR umidade_ar_perc > 100
UNION ALL SELECT coleta_id, 'turbidez', turbidez_ntu FROM coletas WHERE turbidez_ntu < 0
UNION ALL SELECT coleta_id, 'temp_agua', temp_agua_c FROM coletas
  WHERE temp_agua_c < 0 OR temp_agua_c > 100"""


def physical_range_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Physically impossible readings, written to their own table."""
    return snapshots.publish_and_read(
        quality.physical_range_violations(sources(spark, source_dir).coletas),
        output_root(spark, source_dir, "range_violations"))


LATE_ENTRIES_SQL = """
WITH p AS (
  SELECT coleta_id, data_hora, max(data_hora) OVER (ORDER BY coleta_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS anterior
  FROM coletas)
SELECT coleta_id, data_hora, anterior,
  (epoch_us(anterior) - epoch_us(data_hora)) / 3600000000.0 AS atraso_horas
FROM p WHERE data_hora IS NOT NULL
  AND (epoch_us(anterior) - epoch_us(data_hora)) / 3600000000.0 > 24"""


def late_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Samples entered more than a day after later-collected samples."""
    return quality.late_entries(sources(spark, source_dir).coletas)


def site_description_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Site descriptions spelled in several ways."""
    return quality.site_description_variants(sources(spark, source_dir).locais)


def carac_ph_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-standard spellings of the stored pH class."""
    return quality.carac_ph_variants(sources(spark, source_dir).coletas)
