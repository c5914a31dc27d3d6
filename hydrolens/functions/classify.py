"""Threshold classifications shown on the sample detail page.

A null input gives a null class rather than a default one; a NaN reading
counts as missing too (it is no measurement, and truncating it would fail).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Turbidity above this many NTU (after truncation to an integer) is high.
TURBIDITY_LIMIT = 100
#: Water above this temperature (°C, strictly) counts as heated.
WATER_TEMPERATURE_LIMIT = 25.0
#: Stored pH classes in their standard, precomposed spelling.
PH_CLASSES = ["Ácido", "Neutro", "Básico"]


def _missing(x: Column) -> Column:
    return x.isNull() | F.isnan(x)


def truncated(x: Column) -> Column:
    """Round toward zero to a whole number (bigint); null for a missing reading."""
    return F.when(~_missing(x), x.cast("long"))


def turbidity_class(turbidity: Column, limit: int = TURBIDITY_LIMIT) -> Column:
    """``Alta`` when the truncated turbidity exceeds ``limit``, else ``Baixa``."""
    return F.when(_missing(turbidity), F.lit(None).cast("string")).when(
        truncated(turbidity) > F.lit(limit), F.lit("Alta")).otherwise(F.lit("Baixa"))


def turbidity_status(turbidity: Column, limit: int = TURBIDITY_LIMIT) -> Column:
    """``Turbidez Alta`` or ``Turbidez Normal``, as the badge reads."""
    return F.when(_missing(turbidity), F.lit(None).cast("string")).when(
        truncated(turbidity) > F.lit(limit), F.lit("Turbidez Alta")
    ).otherwise(F.lit("Turbidez Normal"))


def ph_badge(carac_ph: Column) -> Column:
    """Badge from the stored class: exact ``Neutro`` and ``Ácido``, else ``pH Básico``."""
    return (F.when(carac_ph.isNull(), F.lit(None).cast("string"))
            .when(carac_ph == F.lit("Neutro"), F.lit("pH Neutro"))
            .when(carac_ph == F.lit("Ácido"), F.lit("pH Ácido"))
            .otherwise(F.lit("pH Básico")))


def water_temperature_class(temp: Column, limit: float = WATER_TEMPERATURE_LIMIT) -> Column:
    """``Água Aquecida`` strictly above ``limit``, else ``Temperatura Normal``."""
    return F.when(_missing(temp), F.lit(None).cast("string")).when(
        temp > F.lit(limit), F.lit("Água Aquecida")).otherwise(F.lit("Temperatura Normal"))
