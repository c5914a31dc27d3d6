"""Shared inputs of the jobs: the source tables, the views, and output folders.

Jobs take a session and either the folder holding ``coletas.parquet``,
``locais.parquet`` and ``fotos.parquet`` or a :class:`Sources` value, for
example from a database.  The choices that some overview jobs make by default
(a site, classes, chart selections) are named constants here.

Reference SQL constants in the job modules are DuckDB queries over views
named ``coletas``, ``locais`` and ``fotos``; the fragments below are the
shared parts they are assembled from.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from hydrolens.operators import filters, view
from hydrolens.operators.selection import Selection
from hydrolens.session import shared_dir
from hydrolens.sources import tables

#: Site and classes that the single-filter jobs choose unless told otherwise.
SITE = "Anexo II"
CLASSES = ("Ácido", "Neutro")
#: Chart clicks used by the drill-down jobs.
DRILL_RANK = 1
SCATTER_POSITIONS = (0, 1, 5, 42, 600)
MAP_POSITIONS = (0, 3, 7)
SELECTION = Selection(pie=(0,), bar=(1,), scatter=(), map=(2,))
#: Ids that are never sample ids, appended to lookups to show they are ignored.
UNKNOWN_IDS = (-1, -2)


def dataset_key(source: str | tables.Sources) -> str:
    """Short name for the place that tables come from."""
    return hashlib.sha1((source if isinstance(source, str) else source.name).rstrip("/").encode()).hexdigest()[:12]


def output_root(spark: SparkSession, source: str | tables.Sources, table: str) -> str:
    """Folder of a table written from these sources."""
    return shared_dir(spark, "tables", dataset_key(source), table)


def sources(spark: SparkSession, source: str | tables.Sources) -> tables.Sources:
    """The three tables: as given, or read from a folder of exports."""
    return source if isinstance(source, tables.Sources) else tables.read_sources(spark, source)


def enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    s = sources(spark, source_dir)
    return view.enriched_view(s.coletas, s.locais, s.fotos)


def base(spark: SparkSession, source_dir: str) -> DataFrame:
    """The overview's base frame with default filters (every row with a time)."""
    return filters.apply_filters(enriched(spark, source_dir))


def samples(spark: SparkSession, source_dir: str) -> DataFrame:
    s = sources(spark, source_dir)
    return view.one_row_per_sample(s.coletas, s.locais, s.fotos)


# --- reference SQL fragments ---------------------------------------------

#: Site category of ``d`` (a description expression) by the ordered rules.
def category_sql(d: str) -> str:
    return f"""CASE
      WHEN contains(lower({d}), 'anexo iii') OR contains(lower({d}), 'anexo 3') THEN 'Anexo III'
      WHEN contains(lower({d}), 'anexo iv') OR contains(lower({d}), 'anexo 4') THEN 'Anexo IV'
      WHEN contains(lower({d}), 'anexo ii') OR contains(lower({d}), 'anexo 2') THEN 'Anexo II'
      WHEN contains(lower({d}), 'anexo i') OR contains(lower({d}), 'anexo 1') THEN 'Anexo I'
      WHEN contains(lower({d}), 'predio 2') OR contains(lower({d}), 'prédio 2')
           OR contains(lower({d}), 'torre 2') THEN 'Prédio 2'
      WHEN contains(lower({d}), 'predio 1') OR contains(lower({d}), 'prédio 1') THEN 'Prédio 1'
      ELSE 'Outros' END"""


#: Direct-view link of ``u`` (a link expression).
def direct_view_sql(u: str) -> str:
    return f"""CASE WHEN contains({u}, 'drive.google.com') AND contains({u}, 'id=')
      THEN 'https://drive.google.com/uc? export=view&id=' || split_part(split_part({u}, 'id=', 2), '&', 1)
      ELSE {u} END"""


SAMPLE_COLUMNS_SQL = """c.coleta_id, c.data_hora, c.descricao_amostra, c.ph, c.carac_ph,
  c.turbidez_ntu, c.temp_agua_c, c.temp_ar_c, c.umidade_ar_perc, c.h_ion_conc, c.oh_ion_conc,
  c.ponto_orvalho_c"""

#: The 16-column sample view.
VIEW_SQL = f"""SELECT {SAMPLE_COLUMNS_SQL}, l.latitude, l.longitude, l.descricao_local, f.url_foto
  FROM coletas c JOIN locais l ON c.local_id = l.local_id
  LEFT JOIN fotos f ON c.coleta_id = f.coleta_id"""

#: The 18-column enriched view.
ENRICHED_SQL = f"""SELECT {SAMPLE_COLUMNS_SQL}, l.latitude, l.longitude, l.descricao_local, f.url_foto,
  {category_sql('l.descricao_local')} AS local_categoria,
  {direct_view_sql('f.url_foto')} AS url_foto_view
  FROM coletas c JOIN locais l ON c.local_id = l.local_id
  LEFT JOIN fotos f ON c.coleta_id = f.coleta_id"""

#: The base frame with default filters.
BASE_SQL = f"SELECT * FROM ({ENRICHED_SQL}) WHERE data_hora IS NOT NULL"

#: One enriched row per sample with its first link and photo count.
SAMPLES_SQL = f"""SELECT {SAMPLE_COLUMNS_SQL}, l.latitude, l.longitude, l.descricao_local,
  p.url_foto, {category_sql('l.descricao_local')} AS local_categoria,
  {direct_view_sql('p.url_foto')} AS url_foto_view, coalesce(p.n_fotos, 0) AS n_fotos
  FROM coletas c JOIN locais l ON c.local_id = l.local_id
  LEFT JOIN (SELECT coleta_id, min(url_foto) AS url_foto, count(url_foto) AS n_fotos
             FROM fotos GROUP BY coleta_id) p ON c.coleta_id = p.coleta_id"""

ENRICHED_COLUMNS_SQL = """coleta_id, data_hora, descricao_amostra, ph, carac_ph, turbidez_ntu,
  temp_agua_c, temp_ar_c, umidade_ar_perc, h_ion_conc, oh_ion_conc, ponto_orvalho_c, latitude,
  longitude, descricao_local, url_foto, local_categoria, url_foto_view"""
