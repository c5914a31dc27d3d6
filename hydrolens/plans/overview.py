"""Jobs of the overview screen: filters, chart selections, figures and charts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hydrolens.operators import cube, dashboard, distributions, filters, selection, summaries
from hydrolens.operators.filters import Filters
from hydrolens.operators.selection import Selection
from hydrolens.plans.common import (BASE_SQL, CLASSES, DRILL_RANK, ENRICHED_COLUMNS_SQL, ENRICHED_SQL,
                                    MAP_POSITIONS, SCATTER_POSITIONS, SELECTION, SITE, base, enriched, output_root,
                                    sources)
from hydrolens.sources import snapshots


def _in_list(values) -> str:
    return ", ".join(str(int(v)) for v in values)


def hazen_quantiles_sql(values: str, groups: list[str], extremes: bool = False) -> str:
    """Exact quartiles by the box-plot rule over a query ``values`` with column ``x``."""
    g = ", ".join(groups)
    on = " AND ".join(f"o.{c} = h.{c}" for c in groups)
    hs = ", ".join(
        f"least(greatest(n * {p}::DOUBLE + 0.5::DOUBLE, 1::DOUBLE), n::DOUBLE) AS h_{name}"
        for name, p in (("q1", 0.25), ("mediana", 0.5), ("q3", 0.75)))
    picks = []
    for name in ("q1", "mediana", "q3"):
        lo = f"max(CASE WHEN o.r = floor(h.h_{name}) THEN o.x END)"
        hi = f"max(CASE WHEN o.r = ceil(h.h_{name}) THEN o.x END)"
        picks.append(f"{lo} + (h.h_{name} - floor(h.h_{name})) * ({hi} - {lo}) AS {name}")
    ext = ", min(o.x) AS minimo, max(o.x) AS maximo" if extremes else ""
    return f"""
WITH v AS ({values}),
o AS (SELECT {g}, x, row_number() OVER (PARTITION BY {g} ORDER BY x) AS r,
             count(*) OVER (PARTITION BY {g}) AS n FROM v),
h AS (SELECT DISTINCT {g}, n, {hs} FROM o)
SELECT {', '.join('h.' + c for c in groups)}, h.n, {', '.join(picks)}{ext}
FROM o JOIN h ON {on}
GROUP BY {', '.join('h.' + c for c in groups)}, h.n, h.h_q1, h.h_mediana, h.h_q3"""


# --- filters ----------------------------------------------------------------

ONE_SITE_ROWS_SQL = f"SELECT * FROM ({ENRICHED_SQL}) WHERE local_categoria = 'Anexo II'"


def filter_site(spark: SparkSession, source_dir: str, site: str = SITE) -> DataFrame:
    """Enriched-view rows of one site category."""
    return filters.filter_site(enriched(spark, source_dir), site)


CHOSEN_CLASS_ROWS_SQL = f"SELECT * FROM ({ENRICHED_SQL}) WHERE carac_ph IN ('Ácido', 'Neutro')"


def filter_ph_classes(spark: SparkSession, source_dir: str, classes: tuple[str, ...] = CLASSES) -> DataFrame:
    """Enriched-view rows stored exactly as one of the classes."""
    return filters.filter_ph_classes(enriched(spark, source_dir), classes)


TIMED_ROWS_SQL = BASE_SQL


def filter_period(spark: SparkSession, source_dir: str, start: dt.date | None = None,
                  end: dt.date | None = None) -> DataFrame:
    """Enriched-view rows collected from ``start`` to ``end``, by default from the first to the last date."""
    return filters.filter_period(enriched(spark, source_dir), start, end)


BASE_FRAME_SQL = BASE_SQL


def apply_filters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The base frame with default filters: every row with a collection time."""
    return base(spark, source_dir)


# --- chart selections ----------------------------------------------------

def _rank_pick_sql(column: str, rank: int, frame: str = "b") -> str:
    return (f"SELECT {column} AS v FROM {frame} WHERE {column} IS NOT NULL GROUP BY {column} "
            f"ORDER BY count(*) DESC, {column} LIMIT 1 OFFSET {rank}")


PH_RANK_ROWS_SQL = f"""
WITH b AS ({BASE_SQL}), p AS ({_rank_pick_sql('carac_ph', DRILL_RANK)})
SELECT * FROM b WHERE carac_ph = (SELECT v FROM p) OR NOT EXISTS (SELECT 1 FROM p)"""


def drill_ph_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Base-frame rows of the second most frequent pH class."""
    return selection.drill_ph_rank(base(spark, source_dir), DRILL_RANK)


SITE_RANK_ROWS_SQL = f"""
WITH b AS ({BASE_SQL}), p AS ({_rank_pick_sql('local_categoria', DRILL_RANK)})
SELECT * FROM b WHERE local_categoria = (SELECT v FROM p) OR NOT EXISTS (SELECT 1 FROM p)"""


def drill_site_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Base-frame rows of the second most frequent site category."""
    return selection.drill_site_rank(base(spark, source_dir), DRILL_RANK)


SCATTER_PICK_SQL = f"""
WITH b AS ({BASE_SQL}),
n AS (SELECT *, row_number() OVER (ORDER BY data_hora DESC NULLS LAST, coleta_id,
                                            url_foto NULLS LAST) - 1 AS pos FROM b)
SELECT {ENRICHED_COLUMNS_SQL} FROM n
WHERE pos IN ({_in_list(SCATTER_POSITIONS)})
   OR (SELECT count(*) FROM b) <= {len(set(SCATTER_POSITIONS))}"""


def select_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Base-frame rows at a few newest-first positions."""
    return selection.select_rows(base(spark, source_dir), SCATTER_POSITIONS)


def _map_groups_sql(frame: str) -> str:
    return f"""SELECT latitude, longitude,
  row_number() OVER (ORDER BY latitude, longitude, descricao_local, local_categoria) - 1 AS pos
  FROM {frame}
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND descricao_local IS NOT NULL
    AND local_categoria IS NOT NULL
  GROUP BY latitude, longitude, descricao_local, local_categoria"""


MAP_PICK_SQL = f"""
WITH b AS ({BASE_SQL}), g AS ({_map_groups_sql('b')})
SELECT b.* FROM b JOIN g ON b.latitude = g.latitude AND b.longitude = g.longitude
WHERE g.pos IN ({_in_list(MAP_POSITIONS)})"""


def select_map_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Base-frame rows at three map points picked by position."""
    return selection.select_map_points(base(spark, source_dir), MAP_POSITIONS)


CROSS_FILTERED_ROWS_SQL = f"""
WITH b AS ({BASE_SQL}),
p AS ({_rank_pick_sql('carac_ph', SELECTION.pie[0])}),
s AS ({_rank_pick_sql('local_categoria', SELECTION.bar[0])}),
d1 AS (SELECT * FROM b WHERE carac_ph = (SELECT v FROM p) OR NOT EXISTS (SELECT 1 FROM p)),
d2 AS (SELECT * FROM d1 WHERE local_categoria = (SELECT v FROM s) OR NOT EXISTS (SELECT 1 FROM s)),
g AS ({_map_groups_sql('d2')})
SELECT d2.* FROM d2 JOIN g ON d2.latitude = g.latitude AND d2.longitude = g.longitude
WHERE g.pos IN ({_in_list(SELECTION.map)})"""


def cross_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """The base frame after a pie click, a bar click and a map click."""
    return selection.cross_filter(base(spark, source_dir), SELECTION)


# --- headline figures and chart tables -------------------------------------

ROW_COUNT_SQL = f"SELECT count(*) AS total FROM ({BASE_SQL})"


def sample_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the base frame."""
    return summaries.sample_count(base(spark, source_dir))


MEAN_READINGS_SQL = f"""SELECT avg(ph) AS ph_medio, avg(temp_agua_c) AS temp_agua_media,
  avg(temp_ar_c) AS temp_ar_media, avg(umidade_ar_perc) AS umidade_media FROM ({BASE_SQL})"""


def measurement_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean readings of the base frame."""
    return summaries.measurement_means(base(spark, source_dir))


PH_CLASS_SHARES_SQL = f"""
WITH t AS (SELECT carac_ph, count(*) AS quantidade FROM ({BASE_SQL})
           WHERE carac_ph IS NOT NULL GROUP BY carac_ph)
SELECT carac_ph, quantidade,
  100::DOUBLE * quantidade / (sum(quantidade) OVER ())::DOUBLE AS percentual,
  row_number() OVER (ORDER BY quantidade DESC, carac_ph) - 1 AS posicao
FROM t"""


def ph_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pie chart table of the base frame."""
    return summaries.ph_distribution(base(spark, source_dir))


CATEGORY_COUNTS_SQL = f"""
WITH t AS (SELECT local_categoria, count(*) AS q FROM ({BASE_SQL}) GROUP BY local_categoria)
SELECT local_categoria AS "Local", q AS "Quantidade",
  row_number() OVER (ORDER BY q DESC, local_categoria) - 1 AS posicao FROM t"""


def site_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bar chart table of the base frame."""
    return summaries.site_counts(base(spark, source_dir))


MAP_GROUP_COUNTS_SQL = f"""
SELECT latitude, longitude, descricao_local, local_categoria, count(*) AS quantidade,
  row_number() OVER (ORDER BY latitude, longitude, descricao_local, local_categoria) - 1 AS posicao
FROM ({BASE_SQL})
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND descricao_local IS NOT NULL
GROUP BY latitude, longitude, descricao_local, local_categoria"""


def geo_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map table of the base frame."""
    return summaries.geo_counts(base(spark, source_dir))


COLLECTION_DATE_RANGE_SQL = f"""SELECT CAST(min(data_hora) AS DATE) AS data_minima,
  CAST(max(data_hora) AS DATE) AS data_maxima FROM ({ENRICHED_SQL})"""


def date_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last collection dates of the whole enriched view."""
    return summaries.date_bounds(enriched(spark, source_dir))


CATEGORY_OPTIONS_SQL = f"""
SELECT local_categoria, row_number() OVER (ORDER BY local_categoria) - 1 AS posicao
FROM (SELECT DISTINCT local_categoria FROM ({ENRICHED_SQL}))"""


def site_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """Site-category filter options of the whole enriched view."""
    return summaries.site_options(enriched(spark, source_dir))


PH_CLASS_OPTIONS_SQL = f"""
SELECT carac_ph, row_number() OVER (ORDER BY carac_ph) - 1 AS posicao
FROM (SELECT DISTINCT carac_ph FROM ({ENRICHED_SQL}) WHERE carac_ph IS NOT NULL)"""


def ph_class_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """pH-class filter options of the whole enriched view."""
    return summaries.ph_class_options(enriched(spark, source_dir))


SCATTER_POINTS_SQL = f"""SELECT coleta_id, temp_ar_c, umidade_ar_perc, carac_ph, ph, descricao_local
FROM ({BASE_SQL})"""


def scatter_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scatter points of the base frame."""
    return summaries.scatter_series(base(spark, source_dir))


STACKED_TEMPERATURES_SQL = f"""
SELECT coleta_id, 'Água' AS tipo, temp_agua_c AS temperatura FROM ({BASE_SQL})
UNION ALL SELECT coleta_id, 'Ar', temp_ar_c FROM ({BASE_SQL})"""


def temperatures_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Water and air temperatures of the base frame, stacked."""
    return summaries.temperatures_long(base(spark, source_dir))


HEADLINE_TEXT_SQL = f"""
SELECT CAST(count(*) AS VARCHAR) AS total,
  coalesce(printf('%.2f', avg(ph)), '-') AS ph,
  coalesce(printf('%.1f', avg(temp_agua_c)) || '°C', '-') AS agua,
  coalesce(printf('%.1f', avg(temp_ar_c)) || '°C', '-') AS ar,
  coalesce(printf('%.1f', avg(umidade_ar_perc)) || '%', '-') AS umidade
FROM ({BASE_SQL})"""


def kpi_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures of the base frame as display text."""
    return summaries.kpi_report(base(spark, source_dir))


SUMMARY_SQL = f"""
SELECT count(*) AS total, avg(ph) AS ph_medio, avg(temp_agua_c) AS temp_agua_media,
  avg(temp_ar_c) AS temp_ar_media, avg(umidade_ar_perc) AS umidade_media
FROM ({BASE_SQL})"""


def overview_summary(spark: SparkSession, source_dir: str, chosen: Filters | None = None) -> DataFrame:
    """Rows and mean readings of the chosen site, classes and period; by default of everything with a time."""
    return summaries.overview_summary(enriched(spark, source_dir), chosen)


DAILY_TOTALS_SQL = f"""
SELECT CAST(data_hora AS DATE) AS data, local_categoria, carac_ph, count(*) AS linhas,
  count(ph) AS ph_n, sum(ph) AS ph_soma, count(temp_agua_c) AS temp_agua_n, sum(temp_agua_c) AS temp_agua_soma,
  count(temp_ar_c) AS temp_ar_n, sum(temp_ar_c) AS temp_ar_soma,
  count(umidade_ar_perc) AS umidade_n, sum(umidade_ar_perc) AS umidade_soma
FROM ({BASE_SQL}) GROUP BY 1, 2, 3"""


def overview_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily totals per site category and pH class, written as a table that answers any filter."""
    s = sources(spark, source_dir)
    return snapshots.publish_and_read(cube.overview_cube(s.coletas, s.locais, s.fotos),
                                      output_root(spark, source_dir, "overview_cube"))


# --- distributions -------------------------------------------------------

TURBIDITY_BINS_SQL = f"""
WITH v AS (SELECT turbidez_ntu AS x FROM ({BASE_SQL}) WHERE turbidez_ntu IS NOT NULL),
r AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 15.0 AS raw FROM v),
w AS (SELECT lo, hi, CASE WHEN hi = lo THEN 1.0 ELSE
        (SELECT min(m * power(10, floor(log10(raw)))) FROM (VALUES (1), (2), (5), (10)) t(m)
         WHERE m * power(10, floor(log10(raw))) >= raw) END AS width FROM r WHERE lo IS NOT NULL),
k AS (SELECT CAST(floor(x / width) AS BIGINT) AS k, count(*) AS c FROM v, w GROUP BY 1),
s AS (SELECT generate_series AS k, width FROM w,
        generate_series(CAST(floor(lo / width) AS BIGINT), CAST(floor(hi / width) AS BIGINT)))
SELECT s.k * s.width AS bin_inicio, (s.k + 1) * s.width AS bin_fim, coalesce(k.c, 0) AS contagem
FROM s LEFT JOIN k ON s.k = k.k"""


def turbidity_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Turbidity histogram of the base frame in about 15 round-width bins."""
    return distributions.turbidity_histogram(base(spark, source_dir))


_TEMPERATURES_SQL = f"""SELECT 'Água' AS tipo, coleta_id, temp_agua_c AS x FROM ({BASE_SQL})
  WHERE temp_agua_c IS NOT NULL
  UNION ALL SELECT 'Ar', coleta_id, temp_ar_c FROM ({BASE_SQL}) WHERE temp_ar_c IS NOT NULL"""

TEMPERATURE_BOXES_SQL = f"""
WITH q AS ({hazen_quantiles_sql(_TEMPERATURES_SQL, ['tipo'])}),
v AS ({_TEMPERATURES_SQL})
SELECT q.tipo, q.n, q.q1, q.mediana, q.q3,
  least(q.q1, (SELECT min(x) FROM v WHERE v.tipo = q.tipo AND x >= q.q1 - 1.5 * (q.q3 - q.q1)))
    AS bigode_inferior,
  greatest(q.q3, (SELECT max(x) FROM v WHERE v.tipo = q.tipo AND x <= q.q3 + 1.5 * (q.q3 - q.q1)))
    AS bigode_superior
FROM q"""


def temperature_box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-plot statistics of the base frame's water and air temperatures."""
    return distributions.temperature_box_stats(base(spark, source_dir))


TEMPERATURE_OUTLIERS_SQL = f"""
WITH q AS ({hazen_quantiles_sql(_TEMPERATURES_SQL, ['tipo'])}),
v AS ({_TEMPERATURES_SQL})
SELECT v.tipo, v.coleta_id, v.x AS temperatura FROM v JOIN q ON v.tipo = q.tipo
WHERE v.x < q.q1 - 1.5 * (q.q3 - q.q1) OR v.x > q.q3 + 1.5 * (q.q3 - q.q1)"""


def temperature_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outlying water and air readings of the base frame."""
    return distributions.temperature_outliers(base(spark, source_dir))


def overview_dashboard(spark: SparkSession, source_dir: str, chosen: Filters | None = None,
                       selection: Selection = SELECTION) -> DataFrame:
    """Every overview figure for the chosen filters and chart selections."""
    return dashboard.overview_figures(enriched(spark, source_dir), chosen, selection)
