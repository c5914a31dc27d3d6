"""Jobs that load the sources, build the views and publish them as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydrolens.operators import reports, view
from hydrolens.plans.common import (ENRICHED_SQL, SAMPLES_SQL, VIEW_SQL, category_sql, enriched,
                                    output_root, samples, sources)
from hydrolens.sources import snapshots, tables

SOURCE_ROW_COUNTS_SQL = """
SELECT 'coletas' AS tabela, count(*) AS linhas FROM coletas
UNION ALL SELECT 'locais', count(*) FROM locais
UNION ALL SELECT 'fotos', count(*) FROM fotos"""


def read_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each source table read with its declared schema."""
    return tables.source_row_counts(sources(spark, source_dir))


COLLECTION_TIMES_SQL = "SELECT coleta_id, CAST(data_hora AS TIMESTAMP) AS data_hora FROM coletas"


def parse_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sample ids with their collection time as a zone-less timestamp."""
    return tables.parse_timestamps(sources(spark, source_dir).coletas)


SAMPLE_VIEW_SQL = VIEW_SQL


def require_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sample view, refused when it is empty."""
    s = sources(spark, source_dir)
    return tables.require_rows(view.sample_view(s.coletas, s.locais, s.fotos))


def sample_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the sample view, refusing an empty ``coletas``, and write it as a table."""
    s = sources(spark, source_dir)
    tables.require_rows(s.coletas, "coletas table")
    built = view.sample_view(s.coletas, s.locais, s.fotos)
    return snapshots.publish_and_read(built, output_root(spark, source_dir, "sample_view"))


ENRICHED_VIEW_SQL = ENRICHED_SQL


def enrich_samples(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sample view with site category and direct-view link added."""
    s = sources(spark, source_dir)
    return view.enrich_samples(view.sample_view(s.coletas, s.locais, s.fotos))


def enriched_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the enriched view as a new complete snapshot version and return it."""
    return snapshots.publish_and_read(enriched(spark, source_dir),
                                      output_root(spark, source_dir, "enriched"))


def snapshot_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Serve the enriched snapshot, rebuilding it when older than 300 seconds."""
    return snapshots.refresh(spark, output_root(spark, source_dir, "enriched"),
                             lambda: enriched(spark, source_dir), ttl_seconds=300)


SITE_JOIN_SQL = """
SELECT c.*, l.latitude, l.longitude, l.descricao_local
FROM coletas c JOIN locais l ON c.local_id = l.local_id"""


def join_sites(spark: SparkSession, source_dir: str) -> DataFrame:
    """Samples with a known site and the site's coordinates and description."""
    s = sources(spark, source_dir)
    return view.join_sites(s.coletas, s.locais)


PHOTO_JOIN_SQL = """
SELECT c.coleta_id, f.url_foto
FROM coletas c JOIN locais l ON c.local_id = l.local_id
LEFT JOIN fotos f ON c.coleta_id = f.coleta_id"""


def join_photos(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per photo link of each site-joined sample (a null link if none)."""
    s = sources(spark, source_dir)
    return view.join_photos(view.join_sites(s.coletas, s.locais), s.fotos).select(
        "coleta_id", "url_foto")


ONE_ROW_PER_SAMPLE_SQL = SAMPLES_SQL


def one_row_per_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sample of the enriched view once, with its photo count."""
    return samples(spark, source_dir)


SITE_CATEGORIES_SQL = f"""
SELECT local_id, descricao_local, {category_sql('descricao_local')} AS local_categoria
FROM locais"""


def categorize_sites(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each site with the category of its description."""
    return view.categorized_sites(sources(spark, source_dir).locais).select(
        "local_id", "descricao_local", "local_categoria")


DIRECT_VIEW_LINKS_SQL = """
SELECT coleta_id, url_foto,
  CASE WHEN contains(url_foto, 'drive.google.com') AND contains(url_foto, 'id=')
    THEN 'https://drive.google.com/uc? export=view&id='
         || split_part(split_part(url_foto, 'id=', 2), '&', 1)
    ELSE url_foto END AS url_foto_view
FROM fotos"""


def normalize_photo_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each photo row with its direct-view link."""
    return reports.normalize_photo_urls(sources(spark, source_dir).fotos)


RESOLVED_PHOTO_LINKS_SQL = """
WITH r AS (
  SELECT coleta_id, url_foto,
    nullif(CASE
      WHEN contains(url_foto, 'drive.google.com') AND contains(url_foto, 'id=')
        THEN split_part(split_part(url_foto, 'id=', 2), '&', 1)
      WHEN contains(url_foto, 'drive.google.com') AND contains(url_foto, '/d/')
        THEN split_part(split_part(url_foto, '/d/', 2), '/', 1) END, '') AS foto_id
  FROM fotos)
SELECT coleta_id, url_foto, foto_id,
  'https://drive.google.com/thumbnail?id=' || foto_id || '&sz=w500' AS foto_miniatura,
  CASE WHEN foto_id IS NOT NULL THEN 'https://drive.google.com/file/d/' || foto_id || '/view'
       ELSE url_foto END AS foto_link,
  CASE WHEN url_foto IS NULL THEN 'missing' WHEN foto_id IS NOT NULL THEN 'ok'
       ELSE 'invalid' END AS foto_status
FROM r"""


def resolve_photo_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each photo row with file id, thumbnail, open link and status."""
    return reports.resolve_photo_links(sources(spark, source_dir).fotos)
