"""Split the raw tables into rows fit for analysis, removed rows and blanked values.

Every rule sees the tables as given, so the order of the rules does not matter
and each raw row ends up in exactly one place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolens import schemas
from hydrolens.functions.classify import PH_CLASSES
from hydrolens.operators import quality
from hydrolens.session import saved

#: Stored values that were calculated from a reading and go when it goes.
DERIVED = {"ph": ["h_ion_conc", "oh_ion_conc"], "umidade_ar_perc": ["ponto_orvalho_c"]}


@dataclass(frozen=True)
class CleanTables:
    """What a load splits into.

    ``coletas``, ``locais`` and ``fotos`` are the rows to work with.
    ``coletas_removidas``, ``locais_removidos`` and ``fotos_removidas`` hold
    the rest with a reason (``motivo``), and ``valores_apagados`` the values
    that kept samples lost.
    """

    coletas: DataFrame
    locais: DataFrame
    fotos: DataFrame
    coletas_removidas: DataFrame
    locais_removidos: DataFrame
    fotos_removidas: DataFrame
    valores_apagados: DataFrame


def standing_sites(locais: DataFrame) -> DataFrame:
    """Each ``local_id`` with ``canonico``, the site that stands for it: itself unless it was registered before."""
    return (locais.select("local_id").join(quality.duplicate_sites(locais), "local_id", "left")
            .select("local_id", F.coalesce("canonico", "local_id").alias("canonico")))


def checked_samples(coletas: DataFrame, locais: DataFrame) -> DataFrame:
    """Every sample as typed, with what the rules found.

    Adds ``original_id`` (the first of equal entries, null if it is the first
    itself), ``canonico`` (the site that stands for its site, null if that is
    unknown) and ``classe_padrao`` (the standard spelling of its pH class, null if none).

    What the rules found is written first.  Its size is known then, and as long
    as it is small the samples stay where they are and are not shuffled.
    """
    spellings = saved(quality.carac_ph_variants(coletas).select("carac_ph", "classe_padrao"), "ph-spellings")
    repeated = saved(quality.duplicate_sample_entries(coletas), "repeated-entries")
    sites = saved(standing_sites(locais), "standing-sites")
    standard = F.when(F.col("carac_ph").isin(PH_CLASSES), F.col("carac_ph")).otherwise(F.col("classe_padrao"))
    return (coletas.join(repeated, "coleta_id", "left").join(sites, "local_id", "left").join(spellings, "carac_ph", "left")
            .select(*coletas.columns, "original_id", "canonico", standard.alias("classe_padrao")))


def _impossible(column: str) -> Column:
    """Whether a reading breaks one of the plausibility rules."""
    x, broken = F.col(column), F.lit(False)
    for _, of, low, high in quality.RANGE_RULES:
        if of == column:
            for bound in ([x < low] if low is not None else []) + ([x > high] if high is not None else []):
                broken = broken | bound
    return F.coalesce(broken, F.lit(False))


def _blanked() -> dict[str, Column]:
    """For each column that may lose its value: whether it does."""
    lost = {}
    for _, reading, _, _ in quality.RANGE_RULES:
        for column in [reading, *DERIVED.get(reading, [])]:
            lost[column] = _impossible(reading)
    return lost


def kept_samples(checked: DataFrame) -> DataFrame:
    """Samples that neither repeat an earlier entry nor lack a known site, with clean values.

    They carry the id of the site that stands for theirs and the standard pH
    class.  Impossible readings and what was calculated from them are null.
    """
    clean = {column: F.when(~lost, F.col(column)) for column, lost in _blanked().items()}
    clean |= {"local_id": F.col("canonico"), "carac_ph": F.col("classe_padrao")}
    return (checked.where("original_id IS NULL AND canonico IS NOT NULL")
            .select(*[clean.get(c, F.col(c)).alias(c) for c in schemas.COLETAS.fieldNames()]))


def clean_samples(coletas: DataFrame, locais: DataFrame) -> DataFrame:
    """The clean samples alone, for jobs that need no photos and no record of what was removed."""
    return kept_samples(checked_samples(coletas, locais))


def clean_tables(coletas: DataFrame, locais: DataFrame, fotos: DataFrame) -> CleanTables:
    """Apply all rules to the three tables.

    Samples: later copies of an entry (``repetida``) and samples without a
    site (``sem_local``) or with an unknown one (``local_desconhecido``) are
    removed; a copy without a site counts as the latter two.  Sites: of those
    registered twice only the smallest id stays.  Photos: each link of a sample
    stays once, and links of a removed copy move to the first entry.  Rows
    without a link (``sem_link``), further copies (``repetida``) and photos of
    samples that are unknown or removed (``sem_amostra``) go.

    ``coletas`` also gets ``links_foto``, its number of different links.
    Samples are checked and links grouped once; the results are written and feed all outputs.
    """
    checked = saved(checked_samples(coletas, locais), "checked-samples")
    reason = (F.when(F.col("local_id").isNull(), "sem_local").when(F.col("canonico").isNull(), "local_desconhecido")
              .otherwise("repetida"))
    removed = checked.where("original_id IS NOT NULL OR canonico IS NULL").select(
        *coletas.columns, reason.alias("motivo"), "original_id")

    # a photo belongs to the first entry of its sample, unless that has no site
    owners = checked.select("coleta_id", F.when(F.col("canonico").isNotNull(), F.coalesce("original_id", "coleta_id"))
                            .alias("dona"))
    photos = saved(fotos.select("coleta_id", "url_foto").join(owners, "coleta_id", "left")
                   .groupBy("dona", "url_foto", "coleta_id").agg(F.count(F.lit(1)).alias("linhas")), "owned-photos")
    found = photos.where("dona IS NOT NULL AND url_foto IS NOT NULL")
    links = saved(found.groupBy(F.col("dona").alias("coleta_id"), "url_foto").agg(F.sum("linhas").alias("linhas")), "photo-links")
    lost = (photos.where("dona IS NULL OR url_foto IS NULL")
            .select("coleta_id", "url_foto", "linhas",
                    F.when(F.col("dona").isNull(), "sem_amostra").otherwise("sem_link").alias("motivo"))
            .unionByName(links.where("linhas > 1").select("coleta_id", "url_foto", (F.col("linhas") - 1).alias("linhas"),
                                                          F.lit("repetida").alias("motivo"))))
    counts = links.groupBy("coleta_id").agg(F.count(F.lit(1)).alias("links_foto"))
    kept = kept_samples(checked).join(counts, "coleta_id", "left").withColumn(
        "links_foto", F.coalesce("links_foto", F.lit(0)).cast("bigint"))

    entries = [F.when(lost_ & F.col(column).isNotNull(),
                      F.struct(F.lit(column).alias("coluna"), F.col(column).alias("valor"), F.lit(None).cast("string").alias("texto")))
               for column, lost_ in _blanked().items()]
    entries.append(F.when(F.col("classe_padrao").isNull() & F.col("carac_ph").isNotNull(),
                          F.struct(F.lit("carac_ph").alias("coluna"), F.lit(None).cast("double").alias("valor"),
                                   F.col("carac_ph").alias("texto"))))
    blanked = (checked.where("original_id IS NULL AND canonico IS NOT NULL")
               .select("coleta_id", F.inline(F.filter(F.array(*entries), lambda e: e.isNotNull()))))

    repeated = quality.duplicate_sites(locais)
    return CleanTables(
        coletas=kept, locais=locais.join(repeated, "local_id", "left_anti"), fotos=links.select("coleta_id", "url_foto"),
        coletas_removidas=removed, fotos_removidas=lost, valores_apagados=blanked,
        locais_removidos=locais.join(repeated, "local_id").withColumn("motivo", F.lit("repetido")))
