"""Site categories derived from the free-text site description."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Ordered categorisation rules of the sampling dashboard: the description is
#: lower-cased and the first rule with a substring that occurs wins.  Order
#: matters because 'anexo i' is a prefix of 'anexo ii', 'anexo iii' and
#: 'anexo iv'.  'prédio' is written with a precomposed é.
SITE_RULES: list[tuple[tuple[str, ...], str]] = [
    (("anexo iii", "anexo 3"), "Anexo III"),
    (("anexo iv", "anexo 4"), "Anexo IV"),
    (("anexo ii", "anexo 2"), "Anexo II"),
    (("anexo i", "anexo 1"), "Anexo I"),
    (("predio 2", "prédio 2", "torre 2"), "Prédio 2"),
    (("predio 1", "prédio 1"), "Prédio 1"),
]

#: Category of a description that matches no rule, or of a null description.
OTHER_CATEGORY = "Outros"

#: Every category the rules can produce.
CATEGORIES = sorted({cat for _, cat in SITE_RULES} | {OTHER_CATEGORY})

#: Business order of categories on the detail page; 'Anexo II' is not listed.
SITE_ORDER = ["Prédio 1", "Prédio 2", "Anexo I", "Anexo III", "Anexo IV", "Outros"]


def site_category(description: Column,
                  rules: list[tuple[tuple[str, ...], str]] | None = None,
                  default: str = OTHER_CATEGORY) -> Column:
    """Category of a site description by ordered substring rules.

    A chained CASE over ``lower(description)``: evaluated JVM-side inside
    whole-stage code generation, no Python per row.  A null description
    falls through to ``default``.
    """
    lowered = F.lower(description)
    expr = None
    for needles, category in rules or SITE_RULES:
        cond = None
        for needle in needles:
            hit = lowered.contains(needle)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return F.coalesce(expr.otherwise(F.lit(default)), F.lit(default))


def order_rank(category: Column, order: list[str]) -> Column:
    """1-based index of ``category`` in ``order``; null for an unlisted one."""
    return F.nullif(F.array_position(F.array(*[F.lit(c) for c in order]), category),
                    F.lit(0)).cast("long")
