"""Photo links: direct-view rewriting and file-id resolution.

Links are tested with plain case-sensitive substring checks and split on
literal separators, so a link such as ``…/view?ouid=123`` yields ``123``:
the first ``id=`` wins wherever it occurs, as in the dashboard.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Host that marks a file-sharing link.
SHARING_HOST = "drive.google.com"
#: Prefix of the rewritten direct-view link, written as the dashboard writes
#: it, including the space after the question mark.
DIRECT_VIEW_PREFIX = "https://drive.google.com/uc? export=view&id="
#: Thumbnail and open-link templates of the detail page.
THUMBNAIL_PREFIX = "https://drive.google.com/thumbnail?id="
THUMBNAIL_SUFFIX = "&sz=w500"
OPEN_PREFIX = "https://drive.google.com/file/d/"
OPEN_SUFFIX = "/view"


def _id_param(url: Column) -> Column:
    """Text after the first ``id=`` up to the next ``id=``, ``&`` or the end."""
    return F.split_part(F.split_part(url, F.lit("id="), F.lit(2)), F.lit("&"), F.lit(1))


def _path_id(url: Column) -> Column:
    """Text after the first ``/d/`` up to the next ``/`` or the end."""
    return F.split_part(F.split_part(url, F.lit("/d/"), F.lit(2)), F.lit("/"), F.lit(1))


def direct_view_url(url: Column, prefix: str = DIRECT_VIEW_PREFIX) -> Column:
    """Rewrite a sharing link that carries ``id=`` to the direct-view form.

    Other links (and the empty string) pass through; null stays null.
    """
    rewrite = url.contains(SHARING_HOST) & url.contains("id=")
    return F.when(rewrite, F.concat(F.lit(prefix), _id_param(url))).otherwise(url)


def photo_file_id(url: Column) -> Column:
    """File id of a sharing link, or null when none can be read.

    ``id=`` takes precedence over a ``/d/`` path; an empty id is no id.
    """
    on_host = url.contains(SHARING_HOST)
    raw = (F.when(on_host & url.contains("id="), _id_param(url))
           .when(on_host & url.contains("/d/"), _path_id(url)))
    return F.nullif(raw, F.lit(""))


def photo_link_columns(url: Column) -> dict[str, Column]:
    """``foto_id``, ``foto_miniatura``, ``foto_link`` and ``foto_status`` of a link.

    Status is ``missing`` for a null link, ``ok`` when a file id was read and
    ``invalid`` otherwise; an invalid link keeps itself as the open link.
    """
    file_id = photo_file_id(url)
    status = (F.when(url.isNull(), F.lit("missing"))
              .when(file_id.isNotNull(), F.lit("ok"))
              .otherwise(F.lit("invalid")))
    return {
        "foto_id": file_id,
        "foto_miniatura": F.concat(F.lit(THUMBNAIL_PREFIX), file_id, F.lit(THUMBNAIL_SUFFIX)),
        "foto_link": F.when(file_id.isNotNull(),
                            F.concat(F.lit(OPEN_PREFIX), file_id, F.lit(OPEN_SUFFIX))
                            ).otherwise(url),
        "foto_status": status,
    }
