"""Jobs summarising samples per category, month, site and day, and learned rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydrolens import schemas
from hydrolens.operators import distributions, insights, models
from hydrolens.plans.common import ENRICHED_SQL, SAMPLES_SQL, category_sql, enriched, samples, sources
from hydrolens.plans.overview import hazen_quantiles_sql

CATEGORY_SUMMARY_SQL = f"""
SELECT local_categoria, count(*) AS amostras, avg(ph) AS ph_medio,
  avg(temp_agua_c) AS temp_agua_media, avg(temp_ar_c) AS temp_ar_media,
  avg(umidade_ar_perc) AS umidade_media, avg(turbidez_ntu) AS turbidez_media
FROM ({SAMPLES_SQL}) GROUP BY local_categoria"""


def category_measurement_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Samples and mean readings per site category (each sample once)."""
    return insights.category_measurement_summary(samples(spark, source_dir))


MONTHLY_CATEGORY_SQL = f"""
SELECT CAST(date_trunc('month', data_hora) AS DATE) AS mes, local_categoria, count(*) AS amostras,
  avg(ph) AS ph_medio, avg(temp_agua_c) AS temp_agua_media
FROM ({SAMPLES_SQL}) WHERE data_hora IS NOT NULL GROUP BY 1, 2"""


def monthly_category_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Samples, mean pH and water temperature per month and category."""
    return insights.monthly_category_summary(samples(spark, source_dir))


PH_BADGE_BY_CATEGORY_SQL = f"""
WITH t AS (
  SELECT local_categoria,
    CASE WHEN carac_ph IS NULL THEN NULL WHEN carac_ph = 'Neutro' THEN 'pH Neutro'
         WHEN carac_ph = 'Ácido' THEN 'pH Ácido' ELSE 'pH Básico' END AS classe_ph,
    count(*) AS amostras
  FROM ({SAMPLES_SQL}) GROUP BY 1, 2)
SELECT local_categoria, classe_ph, amostras,
  100::DOUBLE * amostras / (sum(amostras) OVER (PARTITION BY local_categoria))::DOUBLE AS percentual
FROM t"""


def ph_class_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """pH badge against site category, counting samples."""
    return insights.ph_class_by_category(samples(spark, source_dir))


TURBIDITY_CLASS_BY_CATEGORY_SQL = f"""
WITH t AS (
  SELECT local_categoria,
    CASE WHEN turbidez_ntu IS NULL THEN NULL WHEN trunc(turbidez_ntu) > 100 THEN 'Alta'
         ELSE 'Baixa' END AS classe_turbidez,
    count(*) AS amostras
  FROM ({SAMPLES_SQL}) GROUP BY 1, 2)
SELECT local_categoria, classe_turbidez, amostras,
  100::DOUBLE * amostras / (sum(amostras) OVER (PARTITION BY local_categoria))::DOUBLE AS percentual
FROM t"""


def turbidity_status_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Turbidity class against site category, counting samples."""
    return insights.turbidity_status_by_category(samples(spark, source_dir))


HEATED_WATER_SHARE_SQL = f"""
SELECT local_categoria, count(temp_agua_c) AS medidas,
  count(CASE WHEN temp_agua_c > 25 THEN 1 END) AS aquecidas,
  CASE WHEN count(temp_agua_c) > 0
       THEN 100::DOUBLE * count(CASE WHEN temp_agua_c > 25 THEN 1 END) / count(temp_agua_c)::DOUBLE
  END AS percentual
FROM ({SAMPLES_SQL}) GROUP BY local_categoria"""


def heated_water_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of samples with water above 25 °C per site category."""
    return insights.heated_water_by_category(samples(spark, source_dir))


PHOTO_COVERAGE_SQL = f"""
WITH s AS (
  SELECT local_categoria, coleta_id,
    max(CASE WHEN nullif(CASE
      WHEN contains(url_foto, 'drive.google.com') AND contains(url_foto, 'id=')
        THEN split_part(split_part(url_foto, 'id=', 2), '&', 1)
      WHEN contains(url_foto, 'drive.google.com') AND contains(url_foto, '/d/')
        THEN split_part(split_part(url_foto, '/d/', 2), '/', 1) END, '') IS NOT NULL
      THEN 1 ELSE 0 END) AS ok
  FROM ({ENRICHED_SQL}) GROUP BY 1, 2)
SELECT local_categoria, count(*) AS amostras, sum(ok) AS com_foto, count(*) - sum(ok) AS sem_foto_valida,
  100::DOUBLE * sum(ok) / count(*)::DOUBLE AS percentual
FROM s GROUP BY local_categoria"""


def photo_coverage_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Samples with at least one usable photo link per site category."""
    return insights.photo_coverage_by_category(enriched(spark, source_dir))


AIR_HUMIDITY_CORRELATION_SQL = f"""
SELECT local_categoria, count(*) AS n,
  CASE WHEN count(*) >= 2 AND var_pop(temp_ar_c) > 0 AND var_pop(umidade_ar_perc) > 0
       THEN corr(temp_ar_c, umidade_ar_perc) END AS correlacao
FROM ({SAMPLES_SQL}) WHERE temp_ar_c IS NOT NULL AND umidade_ar_perc IS NOT NULL
GROUP BY local_categoria"""


def air_humidity_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of air temperature and humidity per site category."""
    return insights.air_humidity_correlation(samples(spark, source_dir))


SITE_SUMMARY_SQL = f"""
SELECT l.local_id, l.descricao_local, {category_sql('l.descricao_local')} AS local_categoria,
  count(*) AS amostras, min(c.data_hora) AS primeira, max(c.data_hora) AS ultima,
  avg(c.ph) AS ph_medio, avg(c.temp_agua_c) AS temp_agua_media
FROM coletas c JOIN locais l ON c.local_id = l.local_id
GROUP BY l.local_id, l.descricao_local"""


def site_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per site: samples, first and last collection, mean pH and water temperature."""
    s = sources(spark, source_dir)
    return insights.site_summary(s.coletas, s.locais)


SITE_LATEST_SAMPLE_SQL = """
WITH r AS (
  SELECT c.local_id, c.coleta_id, c.data_hora, c.ph, c.carac_ph, c.turbidez_ntu, c.temp_agua_c,
    row_number() OVER (PARTITION BY c.local_id ORDER BY c.data_hora DESC, c.coleta_id DESC) AS k
  FROM coletas c JOIN locais l ON c.local_id = l.local_id WHERE c.data_hora IS NOT NULL)
SELECT local_id, coleta_id, data_hora, ph, carac_ph, turbidez_ntu, temp_agua_c FROM r WHERE k = 1"""


def site_latest_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each site's most recent sample."""
    s = sources(spark, source_dir)
    return insights.site_latest_sample(s.coletas, s.locais)


TOP_SITES_SQL = """
WITH t AS (
  SELECT c.local_id, l.descricao_local, count(*) AS amostras
  FROM coletas c JOIN locais l ON c.local_id = l.local_id GROUP BY 1, 2)
SELECT row_number() OVER (ORDER BY amostras DESC, local_id) - 1 AS posicao, local_id,
  descricao_local, amostras
FROM t ORDER BY amostras DESC, local_id LIMIT 10"""


def top_sites(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten sites with the most samples."""
    s = sources(spark, source_dir)
    return insights.top_sites(s.coletas, s.locais, 10)


DAILY_COUNTS_SQL = f"""
SELECT CAST(data_hora AS DATE) AS dia, count(DISTINCT coleta_id) AS amostras, count(*) AS linhas
FROM ({ENRICHED_SQL}) WHERE data_hora IS NOT NULL GROUP BY 1"""


def daily_sample_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct samples and view rows per collection date."""
    s = sources(spark, source_dir)
    return insights.daily_sample_counts(s.coletas, s.locais, s.fotos)


def approx_distinct_samples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct samples and view rows per day and category."""
    s = sources(spark, source_dir)
    return insights.approx_distinct_samples(s.coletas, s.locais, s.fotos)


FREQUENT_SITES_SQL = """
SELECT local_id, count(*) AS amostras_aprox FROM coletas WHERE local_id IS NOT NULL
GROUP BY local_id HAVING count(*) >= 0.01 * (SELECT count(*) FROM coletas)"""


def approx_frequent_sites(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sites receiving at least 1 % of all samples."""
    return insights.frequent_sites(sources(spark, source_dir).coletas, 0.01)


_READINGS_SQL = " UNION ALL ".join(
    f"SELECT local_categoria, '{m}' AS medida, {m} AS x FROM ({SAMPLES_SQL}) WHERE {m} IS NOT NULL"
    for m in schemas.MEASURES)

READING_QUARTILES_SQL = hazen_quantiles_sql(_READINGS_SQL, ["local_categoria", "medida"],
                                            extremes=True)


def measurement_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact quartiles, minimum and maximum of each reading per site category."""
    return distributions.measurement_quartiles(samples(spark, source_dir), schemas.MEASURES)


def approx_measurement_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles of each reading per site category."""
    return distributions.approx_measurement_quantiles(samples(spark, source_dir), schemas.MEASURES)


PH_THRESHOLDS_SQL = """
WITH t AS (SELECT ph, carac_ph FROM coletas
           WHERE ph BETWEEN 0 AND 14 AND carac_ph IN ('Ácido', 'Neutro', 'Básico')),
v AS (SELECT ph, sum(CASE WHEN carac_ph = 'Ácido' THEN 1 ELSE 0 END) AS ac,
             sum(CASE WHEN carac_ph = 'Neutro' THEN 1 ELSE 0 END) AS ne,
             sum(CASE WHEN carac_ph = 'Básico' THEN 1 ELSE 0 END) AS ba
      FROM t GROUP BY ph),
c AS (SELECT ph,
        coalesce(sum(ac) OVER (ORDER BY ph ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS a_lt,
        coalesce(sum(ne) OVER (ORDER BY ph ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS n_lt,
        sum(ne) OVER (ORDER BY ph ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_le,
        sum(ba) OVER () - sum(ba) OVER (ORDER BY ph ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b_gt
      FROM v)
SELECT a.ph AS limiar_acido, b.ph AS limiar_basico, (SELECT count(*) FROM t) AS linhas,
  CAST(a.a_lt - a.n_lt + b.n_le + b.b_gt AS BIGINT) AS acertos,
  (a.a_lt - a.n_lt + b.n_le + b.b_gt) / (SELECT count(*) FROM t)::DOUBLE AS acerto
FROM c a JOIN c b ON a.ph <= b.ph
ORDER BY acertos DESC, limiar_acido, limiar_basico LIMIT 1"""


def ph_class_thresholds(spark: SparkSession, source_dir: str) -> DataFrame:
    """The two pH thresholds that best reproduce the stored class."""
    return models.ph_class_thresholds(sources(spark, source_dir).coletas)


def ph_class_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Samples whose stored pH class disagrees with their pH under the learned thresholds."""
    return models.ph_class_mismatch(sources(spark, source_dir).coletas)


def dew_point_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares fit of the stored dew point on air temperature and humidity."""
    return models.dew_point_fit(sources(spark, source_dir).coletas)


def site_proximity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of sites within 25 m of each other, transitively."""
    return models.site_proximity_clusters(sources(spark, source_dir).locais, 25.0)


def site_region_kmeans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sites partitioned into eight regions by k-means on their coordinates."""
    return models.site_region_kmeans(sources(spark, source_dir).locais, 8)


def water_temperature_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight-week water-temperature forecast per site category."""
    s = sources(spark, source_dir)
    return models.water_temperature_forecast(s.coletas, s.locais, 8)


def reading_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Robust anomaly score of every sample's readings."""
    return models.reading_anomaly_scores(sources(spark, source_dir).coletas)
