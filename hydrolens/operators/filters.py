"""The overview's sidebar filters: site category, pH classes and period.

Each filter is a plain predicate, so the planner pushes it as far down as it
can: the period becomes a timestamp range on the ``coletas`` scan (Parquet
row groups outside it are skipped) and the pH-class list an ``IN`` on it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sentinel site value that disables the site filter.
ALL_SITES = "Todos"
#: Sentinel class value that disables the pH-class filter.
ALL_CLASSES = "Todas"


@dataclass(frozen=True)
class Filters:
    """Sidebar filter values; the defaults select everything with a time."""

    site: str = ALL_SITES
    classes: tuple[str, ...] = field(default=(ALL_CLASSES,))
    start: dt.date | None = None
    end: dt.date | None = None


def filter_site(df: DataFrame, site: str = ALL_SITES) -> DataFrame:
    """Rows of one site category; every row for the sentinel ``Todos``."""
    if site == ALL_SITES:
        return df
    return df.where(F.col("local_categoria") == F.lit(site))


def filter_ph_classes(df: DataFrame, classes: list[str] | tuple[str, ...] = (ALL_CLASSES,)) -> DataFrame:
    """Rows whose stored pH class equals a listed value exactly.

    ``Todas`` anywhere in the list disables the filter; an empty list keeps
    no row; a null class never matches.
    """
    classes = list(classes)
    if ALL_CLASSES in classes:
        return df
    if not classes:
        return df.where(F.lit(False))
    return df.where(F.col("carac_ph").isin(classes))


def _midnight(day: dt.date):
    # a date literal cast to a zone-less timestamp is its midnight, whatever
    # the session or Python time zone
    return F.lit(day).cast("timestamp_ntz")


def filter_period(df: DataFrame, start: dt.date | None = None,
                  end: dt.date | None = None) -> DataFrame:
    """Rows collected on calendar dates ``start`` to ``end``, both inclusive.

    Expressed as ``start 00:00 <= data_hora < (end + 1 day) 00:00`` on the
    wall-clock timestamp, which reaches the scan as a range filter.  A null
    time never passes; without bounds only null times are dropped, which is
    the same as bounding by the view's first and last dates.
    """
    ts = F.col("data_hora")
    cond = ts.isNotNull()
    if start is not None:
        cond = cond & (ts >= _midnight(start))
    if end is not None:
        cond = cond & (ts < _midnight(end + dt.timedelta(days=1)))
    return df.where(cond)


def apply_filters(df: DataFrame, filters: Filters | None = None) -> DataFrame:
    """The overview's base frame: site AND pH classes AND period."""
    f = filters or Filters()
    out = filter_site(df, f.site)
    out = filter_ph_classes(out, f.classes)
    return filter_period(out, f.start, f.end)
