"""Per-sample classifications, photo links and the detail record.

These are row-wise projections: each output row depends on one input row,
so they run as a single pipelined scan with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolens.functions import classify
from hydrolens.functions.formatting import (fixed, local_time_text, scientific, shortest_double_text,
                                            with_unit)
from hydrolens.functions.links import (OPEN_PREFIX, OPEN_SUFFIX, THUMBNAIL_PREFIX, THUMBNAIL_SUFFIX,
                                       direct_view_url, photo_file_id, photo_link_columns)
from hydrolens.operators.selection import first_row_per_sample


def classify_turbidity(coletas: DataFrame, limit: int = classify.TURBIDITY_LIMIT) -> DataFrame:
    """Turbidity class and status after truncation to a whole number."""
    t = F.col("turbidez_ntu")
    return coletas.select("coleta_id", "turbidez_ntu",
                          classify.turbidity_class(t, limit).alias("classe_turbidez"),
                          classify.turbidity_status(t, limit).alias("status_turbidez"))


def classify_ph(coletas: DataFrame) -> DataFrame:
    """The detail page's pH badge from the stored class (the numeric pH is not used)."""
    return coletas.select("coleta_id", "carac_ph",
                          classify.ph_badge(F.col("carac_ph")).alias("classe_ph"))


def classify_water_temperature(coletas: DataFrame,
                               limit: float = classify.WATER_TEMPERATURE_LIMIT) -> DataFrame:
    """Heated-water flag: strictly above ``limit`` °C."""
    return coletas.select("coleta_id", "temp_agua_c",
                          classify.water_temperature_class(F.col("temp_agua_c"), limit)
                          .alias("classe_agua"))


def normalize_photo_urls(fotos: DataFrame) -> DataFrame:
    """Every photo row with its direct-view link ``url_foto_view``."""
    return fotos.select("coleta_id", "url_foto",
                        direct_view_url(F.col("url_foto")).alias("url_foto_view"))


def resolve_photo_links(fotos: DataFrame) -> DataFrame:
    """Every photo row with file id, thumbnail, open link and status."""
    return fotos.select(
        "coleta_id", "url_foto",
        *[c.alias(name) for name, c in photo_link_columns(F.col("url_foto")).items()])


def invalid_photo_links(fotos: DataFrame) -> DataFrame:
    """Photo rows whose link yields no file id (``invalid``) or is null (``missing``)."""
    resolved = resolve_photo_links(fotos)
    return resolved.where(F.col("foto_status") != F.lit("ok")).select(
        "coleta_id", "url_foto", "foto_status")


def sample_report(view: DataFrame, limit_turbidity: int = classify.TURBIDITY_LIMIT,
                  limit_water: float = classify.WATER_TEMPERATURE_LIMIT) -> DataFrame:
    """The full detail record of every sample, one row per ``coleta_id``.

    Each sample is represented by its row with the smallest link (a null
    link last).  Numbers are formatted as the detail page shows them; a null
    reading gives a null field, except the note, which reads
    ``Sem descrição``.
    """
    return sample_records(first_row_per_sample(view), limit_turbidity, limit_water)


def sample_records(rows: DataFrame, limit_turbidity: int = classify.TURBIDITY_LIMIT,
                   limit_water: float = classify.WATER_TEMPERATURE_LIMIT) -> DataFrame:
    """The detail record of rows that are already one per sample.

    :func:`hydrolens.operators.view.one_row_per_sample` gives such rows
    without materialising the photo fan-out, which makes this the cheaper
    path from the source tables.
    """
    # shared intermediate results first, so each is computed once per row
    staged = rows.select(
        "*", photo_file_id(F.col("url_foto")).alias("_fid"),
        F.concat(shortest_double_text(F.col("latitude")), F.lit(", "),
                 shortest_double_text(F.col("longitude"))).alias("_coords"),
        classify.truncated(F.col("turbidez_ntu")).alias("_turb"))
    fid, turb, deg = F.col("_fid"), F.col("_turb"), " °C"
    status = (F.when(F.col("url_foto").isNull(), F.lit("missing"))
              .when(fid.isNotNull(), F.lit("ok")).otherwise(F.lit("invalid")))
    return staged.select(
        "coleta_id",
        F.concat(F.lit("#"), F.col("coleta_id").cast("string")).alias("id_texto"),
        local_time_text(F.col("data_hora"), "dd/MM/yyyy").alias("data"),
        local_time_text(F.col("data_hora"), "HH:mm:ss").alias("hora"),
        "local_categoria", "descricao_local", "carac_ph",
        F.col("_coords").alias("coordenadas"),
        F.coalesce(F.col("descricao_amostra"), F.lit("Sem descrição")).alias("nota"),
        fixed(F.col("ph"), 2).alias("ph_texto"),
        with_unit(fixed(F.col("temp_agua_c"), 1), deg).alias("agua_texto"),
        with_unit(fixed(F.col("temp_ar_c"), 1), deg).alias("ar_texto"),
        with_unit(fixed(F.col("ponto_orvalho_c"), 1), deg).alias("orvalho_texto"),
        with_unit(fixed(F.col("umidade_ar_perc"), 1), " %").alias("umidade_texto"),
        with_unit(turb.cast("string"), " NTU").alias("turbidez_texto"),
        with_unit(scientific(F.col("h_ion_conc")), " mol/L").alias("h_texto"),
        with_unit(scientific(F.col("oh_ion_conc")), " mol/L").alias("oh_texto"),
        F.when(turb.isNotNull(), F.when(turb > F.lit(limit_turbidity), F.lit("Alta"))
               .otherwise(F.lit("Baixa"))).alias("classe_turbidez"),
        F.when(turb.isNotNull(), F.when(turb > F.lit(limit_turbidity), F.lit("Turbidez Alta"))
               .otherwise(F.lit("Turbidez Normal"))).alias("status_turbidez"),
        classify.ph_badge(F.col("carac_ph")).alias("classe_ph"),
        classify.water_temperature_class(F.col("temp_agua_c"), limit_water).alias("classe_agua"),
        fid.alias("foto_id"),
        F.concat(F.lit(THUMBNAIL_PREFIX), fid, F.lit(THUMBNAIL_SUFFIX)).alias("foto_miniatura"),
        F.when(fid.isNotNull(), F.concat(F.lit(OPEN_PREFIX), fid, F.lit(OPEN_SUFFIX)))
        .otherwise(F.col("url_foto")).alias("foto_link"),
        status.alias("foto_status"))
