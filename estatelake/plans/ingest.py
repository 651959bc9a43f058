"""Incremental bronze ingestion and generated-SQL jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.operators import append as append_ops
from estatelake.operators import gold as gold_ops
from estatelake.operators import market_sql as msql
from estatelake.operators.silver import refresh_silver
from estatelake.plans.context import JobContext
from estatelake.plans.layers import bronze_frame

DEFAULT_MARKET_SQL = """```sql
SELECT location, total_properties, avg_price, avg_price_per_sqm
FROM gold_location_summary
WHERE total_properties >= 1
ORDER BY avg_price_per_sqm DESC, location
```"""


def append_bronze_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append landed files batch by batch in landed_at order: the earlier half of the
    landing hours, then the rest, then a rerun (which adds nothing)."""
    ctx = JobContext(spark, data_dir)
    landed = ctx.table("listing_rows")
    bronze, manifest = ctx.run_path("bronze_batches"), ctx.run_path("bronze_batches_manifest")
    cut = landed.agg(F.percentile_approx(F.col("landed_at").cast("long"), 0.5)).first()[0]
    append_ops.append_new_files(landed.where(F.col("landed_at").cast("long") <= cut), bronze, manifest)
    append_ops.append_new_files(landed, bronze, manifest)
    append_ops.append_new_files(landed, bronze, manifest)
    return append_ops.read_bronze(spark, bronze, manifest)


def gold_views(ctx: JobContext) -> dict[str, DataFrame]:
    """The five gold tables under the names generated SQL uses."""
    silver = refresh_silver(bronze_frame(ctx), ctx.aliases()).checkpoint(eager=True)
    gold = gold_ops.gold_listings(silver, ctx.type_terms())
    return {
        "gold_df": gold,
        "gold_location_summary": gold_ops.location_summary(gold),
        "gold_type_summary": gold_ops.type_summary(gold),
        "gold_area_segment": gold_ops.area_segment_summary(silver),
        "gold_top_expensive": gold_ops.top_expensive(silver),
    }


def market_sql(spark: SparkSession, data_dir: str, text: str = DEFAULT_MARKET_SQL) -> DataFrame:
    """Run one generated SQL text (fences stripped, read-only checked) against the gold tables."""
    return msql.run_market_sql(spark, text, gold_views(JobContext(spark, data_dir)))
