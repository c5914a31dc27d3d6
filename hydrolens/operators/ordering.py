"""Global orderings, positions, running maxima and running sums, computed without one-task windows.

A window with no partition key funnels every row through a single task.
Here the caller names *buckets*: coarse keys that follow the same order as the
rows, such as the minute of a time or a million consecutive ids.  Rows are
worked on inside their bucket, many buckets in parallel, and what earlier
buckets add comes from a running total over one row per bucket.  Buckets are
fixed expressions of the row, so every branch of a plan and every retried
task agrees on them, and the same steps run at every size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrolens.functions.categories import SITE_ORDER, order_rank
from hydrolens.functions.formatting import local_time_text, zero_padded

#: A bucket holds 2**20 consecutive ids.
IDS_PER_BUCKET_BITS = 20
_LAST = (1 << 63) - 1


def id_bucket(column: str) -> Column:
    """Bucket of an integer id in ascending order, null last."""
    return F.coalesce(F.shiftright(F.col(column).cast("long"), IDS_PER_BUCKET_BITS), F.lit(_LAST))


def number_bucket(column: str) -> Column:
    """Bucket of a number in ascending order: its whole part, NaN last."""
    return F.when(F.isnan(column), F.lit(_LAST)).otherwise(F.floor(F.col(column)).cast("long"))


def _carried(df: DataFrame, buckets: list[Column], totals: dict[str, Column], combine,
             within: list[str] | None = None) -> tuple[DataFrame, list[str]]:
    """Add what earlier buckets come to, as ``_before_<name>``, and return the bucket columns.

    ``totals`` are aggregates of one bucket and ``combine`` merges those of
    several.  Buckets follow each other within the groups ``within`` names.
    """
    keys = [f"_bucket{i}" for i in range(len(buckets))]
    placed, groups = df.withColumns(dict(zip(keys, buckets))), within or []
    earlier = Window.partitionBy(*groups).orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy(*groups, *keys).agg(*[t.alias(f"_total_{n}") for n, t in totals.items()])
    before = sums.select(*[F.col(k).alias(f"_of{k}") for k in groups + keys],
                         *[combine(f"_total_{n}").over(earlier).alias(f"_before_{n}") for n in totals])
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_of{k}")) for k in groups]
                  + [F.col(k) == F.col(f"_of{k}") for k in keys])
    return placed.join(before, same).drop(*[f"_of{k}" for k in groups + keys]), keys


def with_position(df: DataFrame, order: list[Column], buckets: list[Column],
                  name: str = "posicao") -> DataFrame:
    """Add the 0-based position of each row in the total order ``order``.

    ``buckets`` are non-null and ascend with ``order``.  Rows that tie on
    every order key get consecutive positions in an arbitrary order, so
    ``order`` should end with a unique key when ties matter.
    """
    out, keys = _carried(df, buckets, {"rows": F.count(F.lit(1))}, F.sum)
    own = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return out.withColumn(name, (F.coalesce("_before_rows", F.lit(0)) + own - 1).cast("long")).drop(
        *keys, "_before_rows")


def rows_at(df: DataFrame, positions: list[int], order: list[Column], buckets: list[Column]) -> DataFrame:
    """Rows at the given 0-based positions of the total order ``order``.

    Rows are counted per bucket, which needs only the columns that decide the
    bucket.  Then just the buckets that hold a wanted position are sorted: at
    most as many as there are positions.  ``buckets`` are as for :func:`with_position`.
    """
    keys = [f"_bucket{i}" for i in range(len(buckets))]
    placed = df.withColumns(dict(zip(keys, buckets)))
    before = F.coalesce(F.sum("_rows").over(Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = placed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).withColumn("_before", before)
    wanted = F.filter(F.array(*[F.lit(p).cast("bigint") for p in positions]),
                      lambda p: (p >= F.col("_before")) & (p < F.col("_before") + F.col("_rows")))
    holding = counts.withColumn("_wanted", wanted).where(F.size("_wanted") > 0).drop("_rows")
    place = F.col("_before") + F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return (placed.join(F.broadcast(holding), keys).withColumn("_place", place)
            .where(F.array_contains("_wanted", F.col("_place"))).select(*df.columns))


def previous_max(df: DataFrame, order_col: str, value_col: str, name: str, bucket: Column,
                 within: list[str] | None = None) -> DataFrame:
    """Add the largest non-null ``value_col`` among rows earlier in ``order_col``.

    ``order_col`` must be unique in each of the groups that ``within`` names,
    and ``bucket`` ascend with it.  Null when no earlier row has a value.
    """
    out, keys = _carried(df, [bucket], {"max": F.max(value_col)}, F.max, within)
    earlier = Window.partitionBy(*(within or []), *keys).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return out.withColumn(name, F.greatest(F.max(value_col).over(earlier), "_before_max")).drop(*keys, "_before_max")


def running_sums(df: DataFrame, order_col: str, columns: list[str], bucket: Column,
                 within: list[str] | None = None) -> DataFrame:
    """Add ``cum_<c>``, the sum of ``c`` over rows up to and including each row.

    ``order_col`` must be unique in each of the groups that ``within`` names,
    and ``bucket`` ascend with it.
    """
    out, keys = _carried(df, [bucket], {c: F.sum(c) for c in columns}, F.sum, within)
    upto = Window.partitionBy(*(within or []), *keys).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    return out.withColumns({f"cum_{c}": F.sum(c).over(upto) + F.coalesce(f"_before_{c}", F.lit(0))
                            for c in columns}).drop(*keys, *[f"_before_{c}" for c in columns])


#: Newest-first order of the view: time descending (nulls last), then id,
#: then link (nulls last).  Rows equal on all three are identical rows.
def newest_first_order() -> list[Column]:
    return [F.col("data_hora").desc_nulls_last(), F.col("coleta_id").asc(),
            F.col("url_foto").asc_nulls_last()]


def newest_first_buckets() -> list[Column]:
    """Minutes, the latest first; rows without a time follow, by id."""
    minute = F.unix_date(F.to_date("data_hora")) * 1440 + F.hour("data_hora") * 60 + F.minute("data_hora")
    return [F.coalesce(-minute.cast("long"), F.lit(_LAST)),
            F.when(F.col("data_hora").isNull(), id_bucket("coleta_id")).otherwise(F.lit(0))]


def newest_first(df: DataFrame) -> DataFrame:
    """Every row plus ``posicao``, its 0-based place in newest-first order."""
    return with_position(df, newest_first_order(), newest_first_buckets())


def sort_by_site_order(df: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Every row plus ``posicao`` in the business order of site categories.

    Listed categories come first in list order, unlisted ones after them;
    then ``coleta_id`` ascending and ``url_foto`` ascending with nulls last.
    """
    rank = order_rank(F.col("local_categoria"), order or SITE_ORDER)
    keyed = df.withColumn("_site_rank", rank)
    out = with_position(keyed, [F.col("_site_rank").asc_nulls_last(), F.col("coleta_id").asc(),
                                F.col("url_foto").asc_nulls_last()],
                        [F.coalesce(F.col("_site_rank").cast("long"), F.lit(_LAST)), id_bucket("coleta_id")])
    return out.drop("_site_rank")


def sample_label(coleta_id: Column, data_hora: Column, descricao_local: Column) -> Column:
    """Catalogue label: ``  #07 | 05/03/2024 07:08 | <first 40 characters of the site>``.

    A missing time or description leaves its part empty.
    """
    return F.concat(
        F.lit("  #"), F.coalesce(zero_padded(coleta_id), F.lit("")), F.lit(" | "),
        F.coalesce(local_time_text(data_hora, "dd/MM/yyyy HH:mm"), F.lit("")), F.lit(" | "),
        F.coalesce(F.substring(descricao_local, 1, 40), F.lit("")))


def sample_labels(view: DataFrame) -> DataFrame:
    """``coleta_id`` and its catalogue label ``rotulo`` for every view row."""
    return view.select("coleta_id", sample_label(F.col("coleta_id"), F.col("data_hora"),
                                                 F.col("descricao_local")).alias("rotulo"))


def sample_catalog(view: DataFrame, order: list[str] | None = None) -> DataFrame:
    """The browsing list: a header per listed category, then its rows' labels.

    Categories follow ``order`` (unlisted categories are not listed); items
    follow ``coleta_id``.  Headers come from a per-category aggregate of the
    items, so there are never more header rows than categories.
    """
    order = order or SITE_ORDER
    rank = order_rank(F.col("local_categoria"), order)
    items = view.where(rank.isNotNull()).select(
        rank.alias("_rank"), F.col("local_categoria").alias("categoria"),
        F.lit(1).alias("_kind"), F.lit("item").alias("tipo"), "coleta_id",
        sample_label(F.col("coleta_id"), F.col("data_hora"), F.col("descricao_local")).alias("texto"))
    headers = items.groupBy("_rank", "categoria").agg(F.lit(0).alias("_kind")).select(
        "_rank", "categoria", "_kind", F.lit("header").alias("tipo"),
        F.lit(None).cast("long").alias("coleta_id"),
        F.concat(F.lit("━━━━━━ "), F.col("categoria"), F.lit(" ━━━━━━")).alias("texto"))
    rows = headers.unionByName(items)
    out = with_position(rows, [F.col("_rank").asc(), F.col("_kind").asc(),
                               F.col("coleta_id").asc_nulls_first()],
                        # headers have no id and are a kind of their own
                        [F.col("_rank"), F.col("_kind"), id_bucket("coleta_id")])
    return out.select("posicao", "categoria", "tipo", "coleta_id", "texto")
