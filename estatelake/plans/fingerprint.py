"""Identity of a stored result: the contents of the tables it was built from, the code that
built it and any parameters. A stored result is reused only when all of these match."""

from __future__ import annotations

import hashlib
import json
from functools import lru_cache
from importlib.resources import files

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.plans.context import JobContext

TRAINING_INPUTS = ["listing_rows", "api_responses", "location_aliases", "type_terms", "compound_names"]


@lru_cache(maxsize=1)
def code_version() -> str:
    """Digest of the package's sources, also when it is imported from a zip."""
    h = hashlib.sha1()
    folders = [files("estatelake")]
    while folders:
        for entry in sorted(folders.pop().iterdir(), key=lambda e: e.name):
            if entry.is_dir():
                folders.append(entry)
            elif entry.name.endswith((".py", ".sql")):
                h.update(entry.read_bytes())
    return h.hexdigest()[:16]


def contents(df: DataFrame) -> list[str]:
    """Row count and a sum of row hashes: equal for equal rows in any order and any files."""
    row = df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
    return [str(row[0]), str(row[1])]


def fingerprint(ctx: JobContext, inputs: list[str], params: dict) -> str:
    for name in inputs:
        if name not in ctx.hashed:
            ctx.hashed[name] = contents(ctx.table(name))
    parts = [[name, *ctx.hashed[name]] for name in inputs]
    return json.dumps({"inputs": parts, "code": code_version(), "params": params}, sort_keys=True)


def stored_fingerprint(ctx: JobContext, name: str) -> str | None:
    try:
        row = ctx.spark.read.text(ctx.path(name + "_meta")).first()
    except Exception:  # nothing stored yet
        return None
    return row[0] if row is not None else None


def record_fingerprint(ctx: JobContext, name: str, fp: str) -> None:
    ctx.spark.createDataFrame([(fp,)], "value string").coalesce(1).write.mode("overwrite").text(
        ctx.path(name + "_meta"))


def reuse_or_build(ctx: JobContext, name: str, build, params: dict | None = None) -> DataFrame:
    """The stored table ``name`` when its fingerprint matches, else ``build()`` written there."""
    fp = fingerprint(ctx, TRAINING_INPUTS, params or {})
    if stored_fingerprint(ctx, name) == fp:
        return ctx.spark.read.parquet(ctx.path(name))
    table = ctx.replace(build(), name)
    record_fingerprint(ctx, name, fp)
    return table
