"""The sample view: samples joined to their sites and photo links.

Join strategy.  ``locais`` is a dimension (a few thousand rows per unit of
scale); ``coletas`` and ``fotos`` are the large tables.  No join side is
forced into a broadcast: the planner broadcasts ``locais`` when its measured
size is under the broadcast threshold (and adaptive execution re-checks the
size at run time), and otherwise falls back to a sort-merge join whose
skewed partitions (one site may receive a third of all samples) adaptive
execution splits.  The photo join is keyed by the unique sample id, so it
shuffles evenly.  It comes first: site columns and direct-view links are added
to its result, so they are not shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolens import schemas
from hydrolens.functions.categories import site_category
from hydrolens.functions.links import direct_view_url
from hydrolens.session import saved

#: Samples and photos of 2**17 consecutive ids are moved to one task.
BLOCK_BITS = 17


def join_sites(coletas: DataFrame, locais: DataFrame, *more: str) -> DataFrame:
    """Samples with a known site, plus the site's coordinates and description.

    Inner equi-join on ``local_id``: a null or unknown site drops the sample
    (the planner adds the ``local_id IS NOT NULL`` filter to both scans).
    ``more`` names columns that ``coletas`` has besides its own.
    """
    sites = locais.select("local_id", "latitude", "longitude", "descricao_local")
    return coletas.join(sites, "local_id", "inner").select(
        "coleta_id", "local_id", *schemas.SAMPLE_FIELDS,
        "latitude", "longitude", "descricao_local", *more)


def join_photos(samples: DataFrame, fotos: DataFrame) -> DataFrame:
    """One row per photo link of each sample, or one null-link row if it has none.

    Left equi-join on the unique ``coleta_id``; repeated fotos rows give
    repeated output rows, and photos of unknown samples are left out.
    """
    return samples.join(fotos, "coleta_id", "left")


def sample_view(coletas: DataFrame, locais: DataFrame, fotos: DataFrame) -> DataFrame:
    """The 16-column sample view: one row per (sample, photo link)."""
    sites = locais.select("local_id", "latitude", "longitude", "descricao_local")
    return join_photos(coletas, fotos.select("coleta_id", "url_foto")).join(sites, "local_id").select(*schemas.VIEW_COLUMNS)


def beside_photos(samples: DataFrame, fotos: DataFrame, in_order: bool = False) -> DataFrame:
    """Each id with its rows of ``samples`` and of ``fotos``: coleta_id, ``amostras``, ``links``.

    Both tables are moved once, and neighbouring ids come together, so what is
    made of the result can be written by ranges of ids without moving it again.
    With ``in_order`` each task gets one range of ids; Spark samples them first.
    """
    sample = F.struct(*[c for c in samples.columns if c != "coleta_id"]).alias("_sample")
    rows = samples.select("coleta_id", sample).unionByName(
        fotos.select("coleta_id", F.struct("url_foto").alias("_photo")), allowMissingColumns=True).withColumn(
        "_block", F.shiftright("coleta_id", BLOCK_BITS))
    dealt = rows.repartitionByRange("coleta_id") if in_order else rows.repartition("_block")
    return dealt.groupBy("_block", "coleta_id").agg(
        F.collect_list("_sample").alias("amostras"), F.collect_list("_photo").alias("links")).drop("_block")


def sample_view_by_id(coletas: DataFrame, locais: DataFrame, fotos: DataFrame, in_order: bool = False) -> DataFrame:
    """The rows of :func:`sample_view`, dealt to tasks as :func:`beside_photos` does."""
    both = beside_photos(join_sites(coletas, locais).drop("local_id"), fotos, in_order)
    return both.select("coleta_id", F.inline("amostras"), "links").select("*", F.inline_outer("links")).select(*schemas.VIEW_COLUMNS)


def enrich_samples(view: DataFrame) -> DataFrame:
    """Add ``local_categoria`` and ``url_foto_view`` to a sample view.

    Each column is added only when its input column is present.
    """
    cols = {}
    if "descricao_local" in view.columns:
        cols["local_categoria"] = site_category(F.col("descricao_local"))
    if "url_foto" in view.columns:
        cols["url_foto_view"] = direct_view_url(F.col("url_foto"))
    return view.withColumns(cols)


def categorized_sites(locais: DataFrame) -> DataFrame:
    """``locais`` with ``local_categoria`` computed once per site."""
    return locais.withColumn("local_categoria", site_category(F.col("descricao_local")))


def enriched_view(coletas: DataFrame, locais: DataFrame, fotos: DataFrame) -> DataFrame:
    """The 18-column enriched view, equal to ``enrich_samples(sample_view(...))``.

    The category is derived once per site.
    """
    sites = categorized_sites(locais).select(
        "local_id", "latitude", "longitude", "descricao_local", "local_categoria")
    rows = join_photos(coletas, fotos.select("coleta_id", "url_foto")).join(sites, "local_id")
    return rows.withColumn("url_foto_view", direct_view_url(F.col("url_foto"))).select(*schemas.ENRICHED_COLUMNS)


def numbered_view(coletas: DataFrame, locais: DataFrame, fotos: DataFrame,
                  number: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The enriched view with the ``posicao`` that ``number`` adds to rows.

    ``number`` gets samples with ``url_foto`` and ``local_categoria``.  What
    else the view tells of a site is added afterwards, so that sorting does
    not move it.
    """
    sites = saved(categorized_sites(locais).select("local_id", "latitude", "longitude", "descricao_local", "local_categoria")
                  .withColumn("_site", F.monotonically_increasing_id()), "numbered-sites")
    rows = join_photos(coletas, fotos.select("coleta_id", "url_foto")).join(
        sites.select("local_id", "local_categoria", "_site"), "local_id").drop("local_id")
    return (number(rows).join(sites.select("_site", "latitude", "longitude", "descricao_local"), "_site")
            .withColumn("url_foto_view", direct_view_url(F.col("url_foto"))).select(*schemas.ENRICHED_COLUMNS, "posicao"))


def photo_summary(fotos: DataFrame) -> DataFrame:
    """Per sample id: its smallest non-null link and its number of non-null links.

    Partial aggregation runs before the shuffle, so each sample's photos are
    combined map-side; a sample has at most a handful of photos.
    """
    return fotos.groupBy("coleta_id").agg(
        F.min("url_foto").alias("url_foto"),
        F.count("url_foto").alias("n_fotos"))


def one_row_per_sample(coletas: DataFrame, locais: DataFrame, fotos: DataFrame) -> DataFrame:
    """One enriched row per sample, with its first link and photo count.

    The link is the sample's smallest non-null ``url_foto`` in code-point
    order (null when it has none) and ``n_fotos`` counts its non-null links,
    repeats included.  Photos are reduced per sample before the join, so the
    photo fan-out of the view is never materialised.
    """
    sites = categorized_sites(locais).select(
        "local_id", "latitude", "longitude", "descricao_local", "local_categoria")
    samples = coletas.join(sites, "local_id", "inner")
    photos = photo_summary(fotos)
    out = samples.join(photos, "coleta_id", "left").withColumns({
        "url_foto_view": direct_view_url(F.col("url_foto")),
        "n_fotos": F.coalesce(F.col("n_fotos"), F.lit(0)).cast("long"),
    })
    return out.select(*schemas.ENRICHED_COLUMNS, "n_fotos")


def orphan_samples(coletas: DataFrame, locais: DataFrame) -> DataFrame:
    """Samples that the site join drops: null site (``sem_local``) or unknown site.

    An anti-join against the site ids; together with :func:`join_sites` it
    partitions ``coletas`` by sample id.
    """
    known = locais.select("local_id")
    unknown = coletas.where(F.col("local_id").isNotNull()).join(known, "local_id", "left_anti")
    missing = coletas.where(F.col("local_id").isNull())
    return (missing.select("coleta_id", "local_id", F.lit("sem_local").alias("motivo"))
            .unionByName(unknown.select("coleta_id", "local_id",
                                        F.lit("local_desconhecido").alias("motivo"))))


def orphan_photos(coletas: DataFrame, fotos: DataFrame) -> DataFrame:
    """Photo rows whose sample id is unknown, counted per distinct (id, link)."""
    orphans = fotos.join(coletas.select("coleta_id"), "coleta_id", "left_anti")
    return orphans.groupBy("coleta_id", "url_foto").agg(F.count(F.lit(1)).alias("linhas"))
