"""Drill-down by chart selections, and lookup of samples by id.

Chart clicks arrive as ranks and positions.  A rank names one category of a
frequency table; only that one category value is brought to the driver and
becomes an equality filter that the planner pushes to the scan.  Positions
are resolved by numbering rows in a total order on the cluster; the picked
keys are at most as many as the positions given, which bounds what is
broadcast back.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolens.operators.ordering import newest_first_buckets, newest_first_order, rows_at
from hydrolens.operators.summaries import GEO_KEYS, geo_bucket, geo_groups
from hydrolens.session import saved


@dataclass(frozen=True)
class Selection:
    """Chart selections of the overview: pie and bar ranks, scatter and map positions."""

    pie: tuple[int, ...] = field(default=())
    bar: tuple[int, ...] = field(default=())
    scatter: tuple[int, ...] = field(default=())
    map: tuple[int, ...] = field(default=())


def _rows_at_rank(frame: DataFrame, counts: DataFrame, column: str, rank: int) -> DataFrame:
    """Rows of ``frame`` with the ``rank``-th (0-based) most frequent non-null value of ``column``.

    ``counts`` has ``column`` and ``_rows``.  Ties are broken by the value in
    code-point order.  Adding up is a distributed aggregation with a bounded
    top-k, and at most one value returns to the driver.  A rank past the last
    value leaves the frame unchanged.
    """
    if rank < 0:
        return frame
    totals = counts.where(F.col(column).isNotNull()).groupBy(column).agg(F.sum("_rows").alias("_n"))
    rows = totals.orderBy(F.col("_n").desc(), F.col(column).asc()).offset(rank).limit(1).select(column).collect()
    return frame.where(F.col(column) == F.lit(rows[0][0])) if rows else frame


def drill_ph_rank(base: DataFrame, rank: int, frame: DataFrame | None = None) -> DataFrame:
    """Rows of the pH class at frequency rank ``rank`` of ``base``.

    A rank past the last class leaves the frame unchanged.  Spellings that
    differ in case, spaces or accents are different classes.
    """
    return _rows_at_rank(base if frame is None else frame, base.withColumn("_rows", F.lit(1)), "carac_ph", rank)


def drill_site_rank(base: DataFrame, rank: int, frame: DataFrame | None = None) -> DataFrame:
    """Rows of ``frame`` in the site category at frequency rank ``rank`` of ``base``.

    The ranking always uses ``base``, even when ``frame`` was already
    narrowed by another selection.
    """
    return _rows_at_rank(base if frame is None else frame, base.withColumn("_rows", F.lit(1)), "local_categoria", rank)


def select_rows(frame: DataFrame, positions) -> DataFrame:
    """Rows at the given 0-based positions of ``frame`` in newest-first order.

    Repeated positions count once and positions past the end match nothing.
    When there are no positions, or at least as many as rows, the frame is
    returned unchanged; deciding that reads at most ``len(positions) + 1``
    rows.
    """
    wanted = sorted({int(p) for p in positions if int(p) >= 0})
    if not wanted:
        return frame
    n_wanted = len({int(p) for p in positions})
    if frame.limit(n_wanted + 1).count() <= n_wanted:
        return frame
    return rows_at(frame, wanted, newest_first_order(), newest_first_buckets())


def select_map_points(frame: DataFrame, positions, dedupe: bool = False) -> DataFrame:
    """Rows at the map points picked by position, matched on coordinates only.

    Map groups are those of :func:`geo_groups` in ascending key order.  A
    picked group contributes every row at its latitude and longitude,
    whatever the description, so two picked groups at one point give those
    rows twice; ``dedupe`` keeps each row once instead.
    """
    wanted = sorted({int(p) for p in positions if int(p) >= 0})
    if not positions:
        return frame
    if not wanted:
        return frame.limit(0)
    # the groups are few and used twice
    groups = saved(geo_groups(frame), "map-groups")
    picked = rows_at(groups, wanted, [F.col(k).asc() for k in GEO_KEYS], [geo_bucket()]).select("latitude", "longitude")
    # picked holds at most len(positions) rows
    picked = F.broadcast(picked)
    return frame.join(picked, ["latitude", "longitude"], "left_semi" if dedupe else "inner"
                      ).select(*frame.columns)


def cross_filter(base: DataFrame, selection: Selection | None = None) -> DataFrame:
    """Apply pie, bar, scatter and map selections to ``base`` in that order.

    Pie and bar use only their first rank, both ranked on ``base``, which is
    counted once for the two; scatter and map positions index the output of
    the previous step.
    """
    sel = selection or Selection()
    out = base
    if sel.pie or sel.bar:
        counts = saved(base.groupBy("carac_ph", "local_categoria").agg(F.count(F.lit(1)).alias("_rows")), "frequencies")
        for ranks, column in ((sel.pie, "carac_ph"), (sel.bar, "local_categoria")):
            if ranks:
                out = _rows_at_rank(out, counts, column, ranks[0])
    if sel.scatter:
        out = select_rows(out, sel.scatter)
    if sel.map:
        out = select_map_points(out, sel.map, dedupe=False)
    return out


def first_row_per_sample(view: DataFrame) -> DataFrame:
    """One row per ``coleta_id``: the one with the smallest link, a null link last.

    A single hash aggregation (``min_by`` with partial aggregation), no
    window: each sample has only a handful of rows.
    """
    cols = [c for c in view.columns if c != "coleta_id"]
    key = F.struct(F.col("url_foto").isNull(), F.col("url_foto"))
    picked = view.groupBy("coleta_id").agg(F.min_by(F.struct(*cols), key).alias("_row"))
    return picked.select("coleta_id", *[F.col(f"_row.{c}").alias(c) for c in cols])


def lookup_samples(view: DataFrame, ids) -> DataFrame:
    """One view row per requested sample id that occurs in ``view``.

    ``ids`` is a list (an ``IN`` filter that reaches the scan) or a DataFrame
    with a ``coleta_id`` column (a semi-join).  Repeated and unknown ids are
    harmless.
    """
    if isinstance(ids, DataFrame):
        hits = view.join(ids.select("coleta_id").distinct(), "coleta_id", "left_semi")
    else:
        hits = view.where(F.col("coleta_id").isin([int(i) for i in ids]))
    return first_row_per_sample(hits).select(*view.columns)
