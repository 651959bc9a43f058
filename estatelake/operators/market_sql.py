"""Generated SQL over the gold tables: fence stripping, a read-only check, execution.

The check is lexical and runs as Spark expressions, so a table of generated
texts is screened in parallel: exactly one statement, starting with SELECT or
WITH, without data-changing keywords, functions that call Java code, or files
as tables. Accepted texts are run as a subquery, so Spark's own parser takes
nothing but a query, and with files as tables switched off.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Statement keywords that change data, schema or session state.
FORBIDDEN_KEYWORDS = [
    "INSERT", "UPDATE", "DELETE", "MERGE", "DROP", "CREATE", "ALTER", "TRUNCATE", "GRANT", "REVOKE",
    "SET", "RESET", "USE", "ADD", "LOAD", "CACHE", "UNCACHE", "REFRESH", "MSCK", "ANALYZE", "CALL", "EXECUTE",
]
# Functions that call any Java method by name.
FORBIDDEN_FUNCTIONS = ["REFLECT", "TRY_REFLECT", "JAVA_METHOD"]
# Names that make a path after them a table.
FILE_FORMATS = ["AVRO", "BINARYFILE", "CSV", "JSON", "ORC", "PARQUET", "TEXT", "XML"]
GOLD_VIEWS = ["gold_df", "gold_location_summary", "gold_type_summary", "gold_area_segment", "gold_top_expensive"]

_FENCE = r"(?s)^\s*```[A-Za-z]*\s*\n?(.*?)\s*```\s*$"


def strip_fences(text: Column) -> Column:
    """Text inside a Markdown code fence (```sql ... ```) if present, trimmed."""
    inner = F.regexp_extract(text, _FENCE, 1)
    return F.regexp_replace(F.when(text.rlike(_FENCE), inner).otherwise(text), r"(?U)^\s+|\s+$", "")


# What can hide code from the rules below, as Spark reads it: whichever starts first runs to its own end.
_HIDING = "|".join([
    r"\b[rR]'[^']*'", r'\b[rR]"[^"]*"',                      # raw strings: a backslash is a character
    r"'(?:[^'\\]|\\.)*+'", r'"(?:[^"\\]|\\.)*+"',
    r"--(?:\\\n|[^\r\n])*+",                              # goes on after a backslash at the end of the line
    r"/\*(?:(?!/\*|\*/).)*+\*/",
    r"(`)(?:[^`/:]*+([/:])[^`]*+|[^`]*+)`",                 # quoted names leave a mark, and one more if like a path
])


def _bare(sql: Column) -> Column:
    """SQL text without strings and comments; a quoted name is a backtick, with / or : behind it if it holds one."""
    return F.regexp_replace(sql, f"(?s){_HIDING}", " $1$2 ")


def rejection_reason(text: Column) -> Column:
    """NULL for an acceptable text, else the first of: empty, unclosed (a string, name or comment without an end, or
    a comment inside a comment), multiple_statements, not_a_query, forbidden_keyword, forbidden_function, file_path."""
    body = F.regexp_replace(_bare(strip_fences(text)), r"(?U)[\s;]+$", "")
    any_of = lambda words: r"(?i)\b(" + "|".join(words) + r")\b"
    return (F.when(text.isNull() | (body == ""), "empty")
            .when(body.rlike(r"""['"]|/\*|\*/"""), "unclosed")
            .when(body.contains(";"), "multiple_statements")
            .when(~body.rlike(r"(?i)^[\s(]*(SELECT|WITH)\b"), "not_a_query")
            .when(body.rlike(any_of(FORBIDDEN_KEYWORDS)), "forbidden_keyword")
            .when(body.rlike(any_of(FORBIDDEN_FUNCTIONS)) | body.rlike(r"`[/:]?\s*\("), "forbidden_function")
            .when(body.rlike(any_of(FILE_FORMATS) + r"\s*\.") | body.rlike(r"\.\s*`[/:]"), "file_path"))


def check_texts(texts: DataFrame, text_col: str = "sql") -> DataFrame:
    """Each text with ``accepted`` and, when rejected, the ``reason``."""
    reason = rejection_reason(F.col(text_col))
    return texts.withColumns({"accepted": reason.isNull(), "reason": reason})


def check_text(spark: SparkSession, text: str) -> str | None:
    """The rejection reason of one text (NULL when acceptable)."""
    return spark.createDataFrame([(text,)], "sql string").select(rejection_reason(F.col("sql"))).first()[0]


def clean_text(text: str) -> str:
    m = re.match(r"(?s)^\s*```[A-Za-z]*\s*\n?(.*?)\s*```\s*$", text)
    return (m.group(1) if m else text).strip().rstrip(";").strip()


def run_market_sql(spark: SparkSession, text: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Check ``text``, expose ``tables`` as temporary views and run it with Spark SQL."""
    reason = check_text(spark, text)
    if reason is not None:
        raise ValueError(f"rejected generated SQL: {reason}")
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    files_as_tables = spark.conf.get("spark.sql.runSQLOnFiles")
    spark.conf.set("spark.sql.runSQLOnFiles", "false")
    try:
        return spark.sql(f"SELECT * FROM (\n{clean_text(text)}\n)")
    finally:
        spark.conf.set("spark.sql.runSQLOnFiles", files_as_tables)
