"""Media types and file-size estimates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Store media type ids: 1 MPEG audio file, 2 AAC audio file, 3 MPEG-4 video file.
MPEG, AAC, MPEG4 = 1, 2, 3
# Bytes per millisecond of each media type: AAC 16, MPEG-4 1250, MPEG 24.
BYTES_PER_MS = {AAC: 16, MPEG4: 1250, MPEG: 24}


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def media_type_id(col) -> Column:
    """Media id from a description: contains AAC, else MPEG-4, else MPEG (any case)."""
    m = F.upper(_c(col))
    return (F.when(m.contains("AAC"), F.lit(AAC))
            .when(m.contains("MPEG-4"), F.lit(MPEG4))
            .when(m.contains("MPEG"), F.lit(MPEG))
            .cast("int"))


def estimate_bytes(seconds, media) -> Column:
    """Estimated file size in 64-bit bytes from whole seconds and a media description."""
    ms = _c(seconds).cast("bigint") * 1000
    mid = media_type_id(media)
    rate = (F.when(mid == AAC, F.lit(BYTES_PER_MS[AAC]))
            .when(mid == MPEG4, F.lit(BYTES_PER_MS[MPEG4]))
            .when(mid == MPEG, F.lit(BYTES_PER_MS[MPEG])))
    return (ms * rate.cast("bigint")).cast("bigint")
