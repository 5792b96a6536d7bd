"""Delimited text (CSV) readers and writers with lossless options.

The writer and reader share one set of options so that a table survives a
round trip: quotes are doubled (RFC 4180), leading and trailing spaces are
kept, null and empty strings stay distinct, and timestamps keep their
microseconds.  Multi-line fields are allowed when reading; a file read that
way is not split, so large files go through :mod:`large_csv`.
"""

from __future__ import annotations

import os
import re
import shutil
from functools import reduce
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"

_COMMON = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "dateFormat": DATE_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Unquoted empty fields are null and quoted ones empty strings; the reader's
# null marker is a NUL character so that it never equals an empty field.
READ_OPTIONS = _COMMON | {"emptyValue": "", "nullValue": "\u0000"}


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "overwrite",
              single_file: bool = False) -> None:
    """Write ``df`` as CSV part files (or one file when ``single_file``).

    The single file is written by many tasks, each at its own place in it.  That takes a shared file system; in other
    stores, and with a header or a ``mode`` that keeps earlier files, one task writes all rows.
    """
    shared = single_file and not header and mode == "overwrite" and _on_file_system(df.sparkSession, path)
    out = df.repartition(1) if single_file and not shared else df
    # An empty string is written as a quoted empty field; null as nothing.
    (out.write.mode(mode).options(**_COMMON).option("emptyValue", '""').option("header", str(header).lower())
        .option("quoteAll", "false").csv(path))
    if shared:
        _join_parts(df.sparkSession, path)


def has_line_breaks(df: DataFrame) -> Column:
    """An aggregate: whether any text of ``df`` holds a line break (null without rows)."""
    texts = [F.col(f"`{f.name}`") for f in df.schema if isinstance(f.dataType, T.StringType)]
    return F.bool_or(reduce(Column.__or__, (text.contains(end) for text in texts for end in "\r\n"), F.lit(False)))


def _on_file_system(spark: SparkSession, path: str) -> bool:
    default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
    return (urlsplit(path).scheme or urlsplit(default).scheme) == "file"


def _join_parts(spark: SparkSession, path: str) -> None:
    """Put the part files just written to ``path`` into one; every task copies whole parts to their places."""
    listed = sorted(spark.read.format("binaryFile").load(path).select("path", "length").collect())
    parts = [(re.sub("^file:/+", "/", file), length) for file, length in listed]
    if len(parts) < 2:
        return
    target = os.path.join(os.path.dirname(parts[0][0]), "part-00000.csv")
    places, size = [], 0
    for part, length in parts:
        places.append((part, size))
        size += length
    with open(target, "wb") as whole:
        whole.truncate(size)

    def copy(place: tuple[str, int]) -> None:
        with open(place[0], "rb") as part, open(target, "r+b") as whole:
            whole.seek(place[1])
            shutil.copyfileobj(part, whole, 1 << 20)

    spark.sparkContext.parallelize(places, len(places)).foreach(copy)
    for part, _ in parts:
        folder, name = os.path.split(part)
        for made in (part, os.path.join(folder, f".{name}.crc")):
            if os.path.exists(made):
                os.remove(made)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, header: bool = True,
             multi_line: bool = True, drop_malformed: bool = False) -> DataFrame:
    """Read CSV written by :func:`write_csv` (or compatible text).

    With ``header`` the file's header names the columns and the declared
    ``schema`` is matched by name (``enforceSchema`` off); without it the
    schema applies by position.  A malformed line raises an error, or is
    dropped when asked.
    """
    reader = (spark.read.options(**READ_OPTIONS)
              .option("header", str(header).lower())
              .option("multiLine", str(multi_line).lower())
              .option("mode", "DROPMALFORMED" if drop_malformed else "FAILFAST"))
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false" if header else "true")
    else:
        reader = reader.option("inferSchema", "false")
    return reader.csv(path)
