"""Mix the sources of a corpus to target weights by repeating and thinning documents.

Tokens are counted per source, each source gets a target, and target divided
by size is the source's repetition rate.  A document is emitted floor(rate)
times, plus once more with a probability equal to the fraction that is left,
drawn from a hash, so reruns and retried tasks agree.  Everything is
DataFrame code; only one row per source is ever gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrolens.llm.text import word_count
from hydrolens.session import saved


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3),
                   most_repeats: float = 3.0) -> DataFrame:
    """Share the total size among sources by weight, none above ``most_repeats`` times its size.

    ``sizes`` has ``source`` and ``size``.  Sources take the weights in turn,
    by code point with null last.  What a capped source can't take is shared
    again by weight among the others.  That ends at one level L with target =
    min(cap, L * weight): with sources ordered by cap / weight, L is the
    largest of (total - caps before) / (weights from here on).

    Returns source, source_size, weight, target.  The windows see one row per source.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = F.array(*[F.lit(float(w)) for w in weights])
    weighed = by_source.withColumn("weight", F.get(listed, turn % len(weights))).withColumn(
        "cap", F.col("source_size") * F.lit(float(most_repeats)))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    onward = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = F.max("step").over(everything)
    return (weighed.withColumn("total", F.sum("source_size").over(everything))
            .withColumn("step", (F.col("total") - before) / onward)
            .select("source", "source_size", "weight",
                    F.least("cap", F.greatest(level, F.lit(0.0)) * F.col("weight")).alias("target")))


def drawn(seed: int, *keys: Column) -> Column:
    """A number from 0 to 1 (exclusive) that depends only on the keys and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / F.lit(float(2 ** 53))


def planned_mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3),
                most_repeats: float = 3.0, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per document: ``doc`` (all its columns), ``size``,
    ``source_size``, ``target`` and ``copies``.  Null texts and texts without
    words have size 0 and a rate of 0 if their whole source is empty.  Rows
    that agree in id and text are drawn alike.  An empty table gives no rows.
    The targets are written first, so the join knows their size: few sources
    are broadcast, many are joined by a shuffle in which a large source is split.
    """
    sized = docs.select(F.struct("*").alias("doc"), F.col("source").alias("_source"),
                        word_count(F.col("text")).alias("size"))
    targets = saved(source_targets(sized.select(F.col("_source").alias("source"), "size"),
                                   weights, most_repeats), "source-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = drawn(seed, F.col("doc.doc_id"), F.col("doc.text"))
    return (sized.join(targets, F.col("_source").eqNullSafe(F.col("source")))
            .withColumn("rate", rate)
            .select("doc", "size", "source_size", "target",
                    (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("int"))
                    .cast("int").alias("copies")))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: every document as often as :func:`planned_mix` says, with its own columns."""
    return (planned_mix(docs, **settings).where("copies > 0")
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*"))


def mixture_report(spark: SparkSession, source: str) -> DataFrame:
    """Size, source target and words taken for each document of the mix over ``documents``."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    return planned_mix(docs.select("doc_id", "text", "source")).select(
        F.col("doc.doc_id").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"))
