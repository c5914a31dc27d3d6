"""Structured Streaming jobs over arriving sample and photo rows.

Sources are folders that receive Parquet files (an export that appends a
file per load); files are taken in arrival order, which for ``coletas``
is entry order, so rows arrive in ``coleta_id`` order.  Each job keeps its
progress in a checkpoint folder and writes through ``foreachBatch`` into a
folder per micro-batch id, replacing that folder when a batch is replayed
after a restart: a batch is either fully visible once or replaced by its
replay, so nothing is lost or written twice.  Aggregating jobs keep their
running totals in Spark's state store and publish the complete result as
a new table version per batch.

Rules that depend on everything that arrived before a row (lateness
against the latest earlier collection time, duplicates of earlier rows)
are evaluated per row, not per batch, so results do not depend on how the
stream is cut into batches.  What they need from earlier batches (the latest
time, the largest id) is one value, written per batch and read back for
batches with smaller ids only.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hydrolens import schemas
from hydrolens.functions.categories import site_category
from hydrolens.functions.links import photo_link_columns
from hydrolens.operators import maintenance
from hydrolens.operators.ordering import id_bucket, previous_max
from hydrolens.sources import snapshots, tables

BATCH = "batch_id"


def read_stream(spark: SparkSession, folder: str, table: str,
                files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder``, with the table's schema."""
    reader = spark.readStream.schema(schemas.SOURCE_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH}={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(_batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, before: int | None = None,
                 keep_batch: bool = False) -> DataFrame | None:
    """Rows written by :func:`write_batch`, optionally only of batches before ``before``."""
    try:
        df = spark.read.parquet(root)
    except AnalysisException:
        return None
    if before is not None:
        df = df.where(F.col(BATCH) < F.lit(before))
    return df if keep_batch else df.drop(BATCH)


def _ts_literal(value):
    """A zone-less timestamp literal (or null) from a Python datetime."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
         output_mode: str = "append") -> StreamingQuery:
    return (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
            .foreachBatch(handler).trigger(availableNow=True).start())


# --- the sample view -----------------------------------------------------------

def sample_view_stream(spark: SparkSession, coletas_folder: str, locais_path: str,
                       fotos_path: str, output: str, checkpoint: str,
                       files_per_batch: int | None = None) -> StreamingQuery:
    """Keep the sample view for arriving samples.

    Each batch adds its samples to those that arrived before and merges the
    view (:mod:`hydrolens.operators.maintenance`): samples arrive in id order,
    so it rewrites the newest bucket of ids and those whose sites or photos
    changed.  A job that finds no new samples merges once as well, so new sites
    and photos take effect without them.  A sample whose site is not known yet
    has no rows until the site is.  A replayed batch replaces its samples,
    and merging again changes nothing.
    """
    root, samples_written = output.rstrip("/"), threading.Event()

    def merge() -> None:
        arrived = read_batches(spark, f"{root}/samples")
        if arrived is not None:
            maintenance.merge_view(arrived.select(*schemas.COLETAS.fieldNames()),
                                   tables.read_table(spark, locais_path, "locais"),
                                   tables.read_table(spark, fotos_path, "fotos"), f"{root}/view")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{root}/samples", batch_id)
        samples_written.set()
        merge()

    query = _run(read_stream(spark, coletas_folder, "coletas", files_per_batch), handle, checkpoint)
    while query.isActive and not samples_written.wait(0.1):
        pass
    if not samples_written.is_set():
        merge()
    return query


def read_sample_view(spark: SparkSession, output: str) -> DataFrame:
    """The view kept by :func:`sample_view_stream`."""
    return maintenance.read_merged_view(spark, f"{output.rstrip('/')}/view")


# --- running counts ----------------------------------------------------------------

def _publish_complete(root: str) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        snapshots.publish(batch, root)
    return handle


def site_counts_stream(spark: SparkSession, coletas_folder: str, locais_path: str,
                       output: str, checkpoint: str,
                       files_per_batch: int | None = None) -> StreamingQuery:
    """Running sample count per site category (stateful aggregation, complete output)."""
    sites = tables.read_table(spark, locais_path, "locais").select(
        "local_id", site_category(F.col("descricao_local")).alias("local_categoria"))
    stream = read_stream(spark, coletas_folder, "coletas", files_per_batch)
    counts = stream.join(sites, "local_id", "inner").groupBy("local_categoria").agg(
        F.count(F.lit(1)).alias("amostras"))
    return _run(counts, _publish_complete(output), checkpoint, "complete")


def overview_kpis_stream(spark: SparkSession, coletas_folder: str, locais_path: str,
                         output: str, checkpoint: str,
                         files_per_batch: int | None = None) -> StreamingQuery:
    """Running sample count and mean readings over samples with a known site."""
    sites = tables.read_table(spark, locais_path, "locais").select("local_id")
    stream = read_stream(spark, coletas_folder, "coletas", files_per_batch)
    kpis = stream.join(sites, "local_id", "inner").agg(
        F.count(F.lit(1)).alias("amostras"), F.avg("ph").alias("ph_medio"),
        F.avg("temp_agua_c").alias("temp_agua_media"), F.avg("temp_ar_c").alias("temp_ar_media"),
        F.avg("umidade_ar_perc").alias("umidade_media"))
    return _run(kpis, _publish_complete(output), checkpoint, "complete")


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete result published by a running-count stream."""
    current = snapshots.latest_version(spark, root)
    return None if current is None else snapshots.read_version(spark, current)


# --- lateness per collection day -------------------------------------------------------

def daily_counts_stream(spark: SparkSession, coletas_folder: str, root: str, checkpoint: str,
                        max_delay_days: int = 7,
                        files_per_batch: int | None = None) -> StreamingQuery:
    """Count on-time samples per collection day; divert late and untimed rows.

    A row is late when its time is more than ``max_delay_days`` before the
    latest time among rows with smaller ids.  Under ``root`` the job writes
    per batch: ``counts`` (on-time rows per day), ``late`` (diverted rows
    with their reason), ``state`` (latest time seen so far) and ``closed``
    (days that no on-time row can reach any more, with their final count).
    """
    delay = F.make_dt_interval(F.lit(max_delay_days))

    def handle(batch: DataFrame, batch_id: int) -> None:
        state = read_batches(spark, f"{root}/state", before=batch_id)
        prev = None if state is None else state.agg(F.max("ultimo")).collect()[0][0]
        rows = previous_max(batch.select("coleta_id", "data_hora"), "coleta_id", "data_hora",
                            "_earlier", id_bucket("coleta_id"))
        latest_before = F.greatest(F.col("_earlier"), _ts_literal(prev))
        judged = rows.withColumn("_late", F.col("data_hora") < latest_before - delay)
        on_time = judged.where(F.col("data_hora").isNotNull() & ~F.coalesce(F.col("_late"), F.lit(False)))
        write_batch(on_time.groupBy(F.to_date("data_hora").alias("dia")).agg(
            F.count(F.lit(1)).alias("amostras")), f"{root}/counts", batch_id)
        diverted = judged.where(F.col("data_hora").isNull() | F.coalesce(F.col("_late"), F.lit(False)))
        write_batch(diverted.select("coleta_id", "data_hora", F.when(
            F.col("data_hora").isNull(), F.lit("sem_data")).otherwise(F.lit("atrasada")).alias("motivo")),
            f"{root}/late", batch_id)
        newest = batch.agg(F.max("data_hora")).collect()[0][0]
        ultimo = max([t for t in (prev, newest) if t is not None], default=None)
        write_batch(spark.createDataFrame([(ultimo,)], "ultimo timestamp_ntz"), f"{root}/state", batch_id)
        if ultimo is not None:
            counts = read_batches(spark, f"{root}/counts")
            done = read_batches(spark, f"{root}/closed", before=batch_id)
            horizon = F.to_date(_ts_literal(ultimo) - delay)
            closing = counts.where(F.col("dia") < horizon).groupBy("dia").agg(
                F.sum("amostras").cast("long").alias("amostras"))
            if done is not None:
                closing = closing.join(done.select("dia"), "dia", "left_anti")
            write_batch(closing, f"{root}/closed", batch_id)

    return _run(read_stream(spark, coletas_folder, "coletas", files_per_batch), handle, checkpoint)


def daily_counts_result(spark: SparkSession, root: str) -> DataFrame:
    """Per collection day, on-time samples counted so far (all batches)."""
    counts = read_batches(spark, f"{root}/counts")
    return counts.groupBy("dia").agg(F.sum("amostras").cast("long").alias("amostras"))


def late_rows_result(spark: SparkSession, root: str) -> DataFrame:
    """Rows diverted as late or untimed."""
    return read_batches(spark, f"{root}/late")


# --- photo links -------------------------------------------------------------

def photo_links_stream(spark: SparkSession, fotos_folder: str, output: str, checkpoint: str,
                       files_per_batch: int | None = None) -> StreamingQuery:
    """Resolve arriving photo links into file ids, thumbnails, open links and status."""
    stream = read_stream(spark, fotos_folder, "fotos", files_per_batch)
    resolved = stream.select("coleta_id", "url_foto",
                             *[c.alias(n) for n, c in photo_link_columns(F.col("url_foto")).items()])

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output, batch_id)

    return _run(resolved, handle, checkpoint)


# --- de-duplication ---------------------------------------------------------

DEDUPE_FIELDS = [c for c in schemas.COLETAS.fieldNames() if c != "coleta_id"]


def dedupe_samples_stream(spark: SparkSession, coletas_folder: str, root: str, checkpoint: str,
                          files_per_batch: int | None = None) -> StreamingQuery:
    """Pass on each arriving sample unless an earlier one equals it in every field but the id.

    Spark's state store keeps the first id of each combination of fields
    (null equal to null).  A batch sees the combinations it touched; samples
    arrive in id order, so those that are new are the ones whose first id lies
    above all ids passed on before.  The combination itself holds the other
    values.  Only the sign of a zero is lost in it and kept beside the id, so
    the state has nothing twice and rows are grouped without sorting them.
    """
    numbers = [f.name for f in schemas.COLETAS.fields if isinstance(f.dataType, T.DoubleType)]
    minus = {c: 1 << i for i, c in enumerate(numbers)}

    def value(column: str) -> Column:
        kept = F.col(f"_{column}")
        if column in minus:
            kept = F.when((kept == 0) & (F.col("_minus").bitwiseAND(minus[column]) != 0), F.lit(-0.0)).otherwise(kept)
        return kept.alias(column)

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = read_batches(spark, f"{root}/last", before=batch_id)
        last = None if before is None else before.agg(F.max("coleta_id")).first()[0]
        firsts = batch.select("coleta_id", *[value(c) for c in DEDUPE_FIELDS])
        new, largest = firsts if last is None else firsts.where(F.col("coleta_id") > last), Observation()
        write_batch(new.observe(largest, F.max("coleta_id").alias("coleta_id")), f"{root}/kept", batch_id)
        write_batch(spark.createDataFrame([(largest.get["coleta_id"],)], "coleta_id bigint"), f"{root}/last", batch_id)

    stream = read_stream(spark, coletas_folder, "coletas", files_per_batch)
    zeros = reduce(Column.__add__, [F.when((F.col(c) == 0) & (F.col(c).cast("string") == "-0.0"), bit).otherwise(0)
                                    for c, bit in minus.items()])
    firsts = stream.groupBy(*[F.col(c).alias(f"_{c}") for c in DEDUPE_FIELDS]).agg(
        F.min("coleta_id").alias("coleta_id"), F.min_by(zeros, "coleta_id").alias("_minus"))
    return _run(firsts, handle, checkpoint, "update")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
