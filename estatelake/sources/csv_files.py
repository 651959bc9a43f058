"""Header CSV exports of listing rows: written and read back without loss.

Values keep leading and trailing spaces, quotes and newlines: fields holding a
quote, comma or newline are quoted, quotes are doubled, and neither side trims
white space. Reading is
multi-line (quoted newlines) and drops a byte-order mark from the header. An
empty string reads back as NULL, as NULL does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BOM = "﻿"
_COMMON = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str, columns: list[str], with_bom: bool = False) -> None:
    """Replace ``path`` with header CSV files holding ``columns`` in that order, all as strings.

    ``with_bom`` starts every file with a byte-order mark (as some portal exports do).
    """
    out = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    if with_bom:
        out = out.withColumnRenamed(columns[0], BOM + columns[0])
    out.write.mode("overwrite").options(**_COMMON).csv(path)


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read header CSV files as all-string columns named from the header (mark removed).

    Files of one call must share a layout; read each layout separately and
    union by name, since the CSV reader binds columns by position.
    """
    df = spark.read.options(**_COMMON, multiLine="true", inferSchema="false").csv(path)
    renamed = {c: c.lstrip(BOM) for c in df.columns if c.startswith(BOM)}
    df = df.withColumnsRenamed(renamed) if renamed else df
    return df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in df.columns])
