"""Row fingerprints used to find repeated rows across loads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(*parts: Column) -> Column:
    """Lowercase hex MD5 of the parts joined by '||', NULL parts as ''.

    ``concat_ws`` skips NULLs, which would let ('a', NULL, 'b') and ('a', 'b')
    collide, so every part is coalesced to '' first.
    """
    return F.md5(F.concat_ws("||", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts]))
