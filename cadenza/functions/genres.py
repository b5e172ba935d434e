"""Genre fields that hold either one name or a list of names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def genre_list(col) -> Column:
    """A variant (or JSON text) genre field as ``array<string>``.

    A list stays a list, a single name becomes a one-element list, and
    NULL (SQL or JSON) stays NULL.
    """
    v = F.col(col) if isinstance(col, str) else col
    as_list = F.try_variant_get(v, "$", "array<string>")
    as_name = F.try_variant_get(v, "$", "string")
    return (F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("array<string>"))
            .when(as_list.isNotNull(), as_list)
            .when(as_name.isNotNull(), F.array(as_name)))


def genre_list_from_json(col) -> Column:
    """As ``genre_list`` for a field read as JSON text."""
    c = F.col(col) if isinstance(col, str) else col
    return genre_list(F.try_parse_json(c))
