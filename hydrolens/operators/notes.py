"""Words of the technicians' notes and the warnings they go with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolens.operators.episodes import warnings
from hydrolens.operators.quality import _folded_udf
from hydrolens.session import saved


def words(folded: Column) -> Column:
    """The different words of a text that :func:`folded_notes` made: unbroken runs of letters."""
    return F.array_distinct(F.regexp_extract_all(F.regexp_replace(folded, r"\p{M}+", ""), F.lit(r"\p{L}+"), F.lit(0)))


def folded_notes(samples: DataFrame) -> DataFrame:
    """Samples with a note, which becomes lower case without accents, however it was composed.

    Plain ASCII notes are lower-cased by Spark; only the others go through Python.
    """
    plain = F.col("descricao_amostra").rlike(r"\A\p{ASCII}*\z")
    noted = samples.where("descricao_amostra IS NOT NULL")
    return (noted.where(plain).withColumn("descricao_amostra", F.lower("descricao_amostra"))
            .unionByName(noted.where(~plain).withColumn("descricao_amostra", _folded_udf(F.col("descricao_amostra")))))


def words_by_warning(samples: DataFrame) -> DataFrame:
    """How often samples whose note has a word raise each warning, beside the share among all noted samples.

    A word counts once per sample.  Samples without the reading that decides a
    warning don't count for it.  Each sample also counts under the empty word, which
    gives the overall share in the same pass.  Counts are combined before
    the shuffle, so neither that word nor a common one is a hot key.
    """
    raised = warnings()
    flags = {f"avisou{i}": column for i, column in enumerate(raised.values())}
    noted = folded_notes(samples.select("descricao_amostra", *[c.alias(name) for name, c in flags.items()]))
    counted = noted.select(*flags, F.explode(F.concat(F.array(F.lit("")), words(F.col("descricao_amostra")))).alias("palavra")) \
        .groupBy("palavra").agg(*[F.struct(F.lit(alert).alias("alerta"), F.count(name).alias("amostras"),
                                           F.count_if(name).alias("com_alerta")).alias(name)
                                  for alert, name in zip(raised, flags)])
    counts = saved(counted.select("palavra", F.inline(F.array(*flags))).where("amostras > 0"), "note-words")
    overall = counts.where("palavra = ''").select("alerta", (F.col("com_alerta") / F.col("amostras")).alias("taxa_geral"))
    return (counts.where("palavra <> ''").join(F.broadcast(overall), "alerta")  # one row per warning
            .select("alerta", "palavra", "amostras", "com_alerta", (F.col("com_alerta") / F.col("amostras")).alias("taxa"),
                    "taxa_geral"))
