"""Data-quality checks: duplicates, impossible readings, late entries, spellings.

Duplicate detection groups rows by the compared columns, or hashes of them, in
one aggregation (partial aggregation first, so even a very common duplicate is
combined map-side) and then joins only the duplicated groups back.
Spelling normal forms need Unicode normalisation, which Spark SQL lacks;
they are computed by an Arrow-batched pandas UDF over the *distinct*
spellings only, never per data row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrolens import schemas
from hydrolens.functions.classify import PH_CLASSES
from hydrolens.operators.ordering import id_bucket, previous_max
from hydrolens.session import saved


def duplicate_photo_rows(fotos: DataFrame) -> DataFrame:
    """(sample, link) pairs registered more than once, with their row count.

    Null links group together; strings are compared exactly.
    """
    counts = fotos.groupBy("coleta_id", "url_foto").agg(F.count(F.lit(1)).alias("linhas"))
    return counts.where(F.col("linhas") >= 2)


def duplicate_sample_entries(coletas: DataFrame) -> DataFrame:
    """Samples typed in twice: every later copy with the id of the first.

    Rows are equal when all twelve columns other than the id are equal,
    null matching null.  Two 64-bit hashes stand for the twelve columns, so
    only they and the id are sent to where equal rows meet.  The groups found
    are written first: as long as they are few, samples are looked up in them
    without being sent again.
    """
    fields = [c for c in schemas.COLETAS.fieldNames() if c != "coleta_id"]
    # hashes skip nulls, so where they are is hashed as well
    content = [*fields, *[F.col(c).isNull() for c in fields]]
    keyed = coletas.select("coleta_id", F.xxhash64(*content).alias("_a"), F.xxhash64(F.lit(1), *content).alias("_b"))
    groups = saved(keyed.groupBy("_a", "_b").agg(F.min("coleta_id").alias("original_id"), F.count(F.lit(1)).alias("_n"))
                   .where(F.col("_n") >= 2).drop("_n"), "equal-entries")
    return keyed.join(groups, ["_a", "_b"]).where(F.col("coleta_id") != F.col("original_id")).select(
        "coleta_id", "original_id")


def _stripped_lower(col):
    # (?U): Unicode white space, as str.strip() understands it
    return F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))


def duplicate_sites(locais: DataFrame) -> DataFrame:
    """Sites registered twice: same coordinates, same description up to case and edge spaces.

    Every member except the group's smallest id, with ``canonico`` that id.
    """
    keyed = (locais.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
             .withColumn("_desc", _stripped_lower(F.col("descricao_local"))))
    keys = ["latitude", "longitude", "_desc"]
    groups = (keyed.groupBy(*keys).agg(F.min("local_id").alias("canonico"),
                                       F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") >= 2).drop("_n"))
    joined = keyed.join(groups, [keyed[k].eqNullSafe(groups[k]) for k in keys], "inner")
    return joined.where(keyed["local_id"] != groups["canonico"]).select(
        keyed["local_id"], groups["canonico"])


#: Plausibility rules for drinking-water readings: (rule, column, low, high);
#: a bound of None is open.  Values equal to a bound are valid.
RANGE_RULES = [
    ("ph", "ph", 0.0, 14.0),
    ("umidade", "umidade_ar_perc", 0.0, 100.0),
    ("turbidez", "turbidez_ntu", 0.0, None),
    ("temp_agua", "temp_agua_c", 0.0, 100.0),
]


def physical_range_violations(coletas: DataFrame, rules=None) -> DataFrame:
    """One row per sample and broken rule: ``coleta_id``, ``regra``, ``valor``.

    All rules are checked in a single pass: each row builds an array of its
    violations, which is then exploded (most rows produce none).
    """
    hits = []
    for rule, column, low, high in rules or RANGE_RULES:
        x = F.col(column)
        bad = None
        if low is not None:
            bad = x < F.lit(low)
        if high is not None:
            bad = (x > F.lit(high)) if bad is None else (bad | (x > F.lit(high)))
        hits.append(F.when(x.isNotNull() & bad,
                           F.struct(F.lit(rule).alias("regra"), x.cast("double").alias("valor"))))
    flagged = coletas.select("coleta_id", F.filter(F.array(*hits), lambda h: h.isNotNull()).alias("_v"))
    return flagged.where(F.size("_v") > 0).select(
        "coleta_id", F.inline("_v"))


def late_entries(coletas: DataFrame, limit_hours: float = 24.0) -> DataFrame:
    """Samples entered after samples collected later than them.

    ``anterior`` is the latest collection time among samples with a smaller
    id (ids follow entry order); rows that lag it by more than
    ``limit_hours`` are reported with the lag in hours.
    """
    timed = coletas.select("coleta_id", "data_hora")
    with_prev = previous_max(timed, "coleta_id", "data_hora", "anterior", id_bucket("coleta_id"))
    lag = F.timestamp_diff("MICROSECOND", F.col("data_hora"), F.col("anterior")) / F.lit(3.6e9)
    out = with_prev.where(F.col("data_hora").isNotNull()).withColumn("atraso_horas", lag)
    return out.where(F.col("atraso_horas") > F.lit(limit_hours)).select(
        "coleta_id", "data_hora", "anterior", "atraso_horas")


def folded_form(text: str | None) -> str | None:
    """Decomposed, combining marks removed, edge white space removed, lower case."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return bare.strip().lower()


def _normal_form_udf(col):
    # the function body is self-contained so that it is shipped to executors by value
    def normal_form(s: pd.Series) -> pd.Series:
        import unicodedata as ud
        return s.map(lambda t: None if t is None else " ".join(ud.normalize("NFC", t).lower().split()))
    return F.pandas_udf(normal_form, T.StringType())(col)


def _folded_udf(col):
    # the function body is self-contained so that it is shipped to executors by value
    def folded(s: pd.Series) -> pd.Series:
        import unicodedata as ud

        def fold(t):
            if t is None:
                return None
            bare = "".join(ch for ch in ud.normalize("NFD", t) if not ud.combining(ch))
            return bare.strip().lower()
        return s.map(fold)
    return F.pandas_udf(folded, T.StringType())(col)


def site_description_variants(locais: DataFrame) -> DataFrame:
    """Normal forms of site descriptions that are spelled in two or more ways.

    Sites are first counted per raw description; only those distinct
    descriptions go through the normalising UDF.
    """
    raw = (locais.where(F.col("descricao_local").isNotNull())
           .groupBy("descricao_local").agg(F.count(F.lit(1)).alias("_sites")))
    normal = raw.withColumn("forma_normal", _normal_form_udf(F.col("descricao_local")))
    grouped = normal.where(F.col("forma_normal") != F.lit("")).groupBy("forma_normal").agg(
        F.count(F.lit(1)).alias("variantes"), F.sum("_sites").alias("sites"))
    return grouped.where(F.col("variantes") >= 2).select(
        "forma_normal", F.col("variantes").cast("long"), F.col("sites").cast("long"))


def carac_ph_variants(coletas: DataFrame) -> DataFrame:
    """Non-standard spellings of the stored pH class and the class each stands for."""
    counts = (coletas.where(F.col("carac_ph").isNotNull() & ~F.col("carac_ph").isin(PH_CLASSES))
              .groupBy("carac_ph").agg(F.count(F.lit(1)).alias("linhas")))
    folded = counts.withColumn("_fold", _folded_udf(F.col("carac_ph")))
    standard = F.lit(None).cast("string")
    for cls in reversed(PH_CLASSES):
        standard = F.when(F.col("_fold") == F.lit(folded_form(cls)), F.lit(cls)).otherwise(standard)
    return folded.select("carac_ph", "linhas", standard.alias("classe_padrao"))
