"""Display formatting of readings, computed JVM-side.

Fixed-point text uses the SQL ``format_number`` with a pattern, which rounds
the exact binary value of the double half-to-even (7.125 gives ``7.12`` and
2.675 gives ``2.67``, as Python's ``format`` does).  ``format_string`` is
only used for the ``%e`` and ``%d`` forms.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed(x: Column, decimals: int) -> Column:
    """``x`` with exactly ``decimals`` digits after the point; null stays null."""
    pattern = "0." + "0" * decimals if decimals > 0 else "0"
    return F.when(x.isNotNull(), F.call_function("format_number", x, F.lit(pattern)))


def with_unit(text: Column, unit: str) -> Column:
    """Append ``unit`` to a non-null text."""
    return F.when(text.isNotNull(), F.concat(text, F.lit(unit)))


def scientific(x: Column, decimals: int = 2) -> Column:
    """``x`` as ``d.dde±XX``; null stays null."""
    return F.when(x.isNotNull(), F.format_string(f"%.{decimals}e", x))


def zero_padded(x: Column, width: int = 2) -> Column:
    """Integer text zero-padded to at least ``width`` digits (123 stays ``123``)."""
    return F.when(x.isNotNull(), F.format_string(f"%0{width}d", x))


def local_time_text(time: Column, pattern: str) -> Column:
    """A time without a zone as text, with ``yyyy``, ``MM``, ``dd``, ``HH``, ``mm`` and ``ss`` in ``pattern``.

    ``date_format`` would read the clock time in the session's zone, where it
    may not exist on a day when clocks change.
    """
    text = time.cast("timestamp_ntz").cast("string")  # 2024-03-10 02:30:00
    fields = {"yyyy": (1, 4), "MM": (6, 2), "dd": (9, 2), "HH": (12, 2), "mm": (15, 2), "ss": (18, 2)}
    parts = [part for part in re.split("(yyyy|MM|dd|HH|mm|ss)", pattern) if part]
    return F.concat(*[F.substring(text, *fields[p]) if p in fields else F.lit(p) for p in parts])


def shortest_double_text(x: Column) -> Column:
    """Shortest decimal text that reads back as the same double, Python style.

    Spark's cast already yields the shortest digits, but switches to
    ``d.dE-4`` notation below 1e-3 and at 1e7 or more, where Python prints
    positional digits down to 1e-4 and below 1e16, and writes ``1e-05``
    rather than ``1.0E-5``.  Those ranges are rebuilt from the mantissa and
    exponent of the cast text.
    """
    text = x.cast("string")
    pattern = r"^(-?)(\d)\.(\d+)E(-?\d+)$"
    sign = F.regexp_extract(text, pattern, 1)
    lead = F.regexp_extract(text, pattern, 2)
    frac = F.regexp_extract(text, pattern, 3)
    exp = F.regexp_extract(text, pattern, 4)
    exp_n = F.when(exp != F.lit(""), exp.cast("int"))
    frac_digits = F.when(frac == F.lit("0"), F.lit("")).otherwise(frac)
    digits = F.concat(lead, frac_digits)
    # 1e-4 <= |x| < 1e-3: positional, e.g. 0.000123
    small = F.concat(sign, F.lit("0.000"), digits)
    # |x| < 1e-4: d.ddde-05
    tiny = F.concat(sign, lead,
                    F.when(frac_digits == F.lit(""), F.lit(""))
                    .otherwise(F.concat(F.lit("."), frac_digits)),
                    F.lit("e-"), F.lpad((-exp_n).cast("string"), 2, "0"))
    # 1e7 <= |x| < 1e16: positional, '.0' when integral
    n_int = exp_n + F.lit(1)
    big = F.when(F.length(digits) <= n_int,
                 F.concat(sign, F.rpad(digits, n_int, "0"), F.lit(".0"))
                 ).otherwise(F.concat(sign, F.substr(digits, F.lit(1), n_int), F.lit("."),
                                      F.substr(digits, n_int + F.lit(1), F.length(digits))))
    # most values print without an exponent and skip the pattern matching
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(~text.contains("E"), text)
            .when(exp == F.lit(""), text)
            .when(exp_n == F.lit(-4), small)
            .when(exp_n < F.lit(-4), tiny)
            .when((exp_n >= F.lit(7)) & (exp_n < F.lit(16)), big)
            .otherwise(text))
