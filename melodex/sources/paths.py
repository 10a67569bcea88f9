"""Paths of files below a root folder, on any file system Spark reads.

Spark reports files under their full address (``hdfs://host:8020/data/x``, ``file:/data/x``),
while callers may name the same root without scheme or host. Only the parts after both are
compared.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_ADDRESS = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def relative_path(path: Column, root: str) -> Column:
    """``path`` without ``root`` in front; the path on its file system when it is not below it."""
    below = re.sub(_ADDRESS, "", root).rstrip("/") + "/"
    plain = F.regexp_replace(path, _ADDRESS, "")
    return F.when(plain.startswith(below), F.substring(plain, len(below) + 1, 1 << 30)).otherwise(plain)
