"""Training-set preparation for the price model, in execution order.

Each quantile is taken over the rows the previous step kept. Global bounds are
two scalars brought to the driver; per-segment bounds are a table joined back
on the segment key, so no segment's rows are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelake.functions.titles import extract_compound, flag_ready, vocabulary
from estatelake.operators.lookups import join_lookups
from estatelake.operators.quantiles import exact_quantiles

# Location spellings repaired before training (after stripping surrounding white space).
LOCATION_FIXES = {"North Coast-sahel": "North Coast-Sahel", "New Cairo - 5th Settlement": "New Cairo"}
# Property types left out of training.
EXCLUDED_TYPES = ["Building", "Unknown"]
UNIT_PRICE_FLOOR = 5000
SEGMENT_KEYS = ["location", "property_type"]


def strip_white(c: Column) -> Column:
    """Remove surrounding white space of any kind (not only spaces)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def with_log_price(gold: DataFrame) -> DataFrame:
    return gold.withColumn("log_price", F.log1p(F.col("price")))


def repair_locations(df: DataFrame, fixes: dict[str, str] = LOCATION_FIXES) -> DataFrame:
    loc = strip_white(F.col("location"))
    expr = loc
    for bad, good in fixes.items():
        expr = F.when(loc == bad, F.lit(good)).otherwise(expr)
    return df.withColumn("location", expr)


def keep_types(df: DataFrame, excluded: list[str] = EXCLUDED_TYPES) -> DataFrame:
    return df.where(~F.col("property_type").isin(*excluded))


def price_bounds(df: DataFrame, lo: float = 0.01, hi: float = 0.99) -> tuple[float | None, float | None]:
    """Global exact quantiles of price (two scalars)."""
    row = exact_quantiles(df, "price", {"q_lo": lo, "q_hi": hi}).first()
    return (row["q_lo"], row["q_hi"]) if row else (None, None)


def trim_price(df: DataFrame, q_lo: float | None, q_hi: float | None) -> DataFrame:
    if q_lo is None:
        return df.limit(0)
    return df.where(F.col("price").between(F.lit(q_lo), F.lit(q_hi)))


def floor_unit_price(df: DataFrame, floor: int = UNIT_PRICE_FLOOR) -> DataFrame:
    """Keep unrounded price / area >= floor, compared exactly as price >= floor * area."""
    return df.where((F.col("area") > 0) & (F.col("price").cast("decimal(38,0)") >= F.col("area") * floor))


def segment_bounds(df: DataFrame, keys: list[str] = SEGMENT_KEYS) -> DataFrame:
    """Per segment: n, deciles of log price and the outlier bounds q10 - 1.5w, q90 + 1.5w."""
    q = exact_quantiles(df, "log_price", {"q10": 0.1, "q90": 0.9}, keys)
    w = F.col("q90") - F.col("q10")
    return q.withColumns({"lower": F.col("q10") - 1.5 * w, "upper": F.col("q90") + 1.5 * w})


def trim_segment_outliers(df: DataFrame, bounds: DataFrame, keys: list[str] = SEGMENT_KEYS) -> DataFrame:
    joined = join_lookups(df, [(bounds.select(*keys, "lower", "upper"), keys)], how="inner")
    return joined.where(F.col("log_price").between(F.col("lower"), F.col("upper"))).drop("lower", "upper")


def with_title_flags(df: DataFrame, compound_names: DataFrame) -> DataFrame:
    """Ready flag and compound of each row's title."""
    return df.withColumn("_names", vocabulary(compound_names, "priority", "name")).withColumns({
        "is_ready": flag_ready(F.col("title")),
        "compound": extract_compound(F.col("title"), F.col("_names")),
    }).drop("_names")


def prepared_for_quantiles(gold: DataFrame) -> DataFrame:
    """Log price, repaired locations and allowed types: the input of the price trim."""
    return keep_types(repair_locations(with_log_price(gold)))


def build_training_frame(gold: DataFrame, compound_names: DataFrame) -> tuple[DataFrame, dict]:
    """The training frame and the number of rows each filter removed.

    The input of the price trim and the frame after the two global filters are
    checkpointed (reliable, shared folder) because each is read by a quantile
    pass and by the filter that follows it.
    """
    start = prepared_for_quantiles(gold).checkpoint(eager=True)
    q_lo, q_hi = price_bounds(start)
    trimmed = trim_price(start, q_lo, q_hi)
    floored = floor_unit_price(trimmed).checkpoint(eager=True)
    bounds = segment_bounds(floored).checkpoint(eager=True)
    final = with_title_flags(trim_segment_outliers(floored, bounds), compound_names)
    cols = ["title", "price", "area", "bedrooms", "bathrooms", "location", "property_type", "price_per_sqm",
            "log_price", "is_ready", "compound"]
    counts = {"q_lo": q_lo, "q_hi": q_hi, "floored_rows": floored.count()}
    return final.select(*cols), counts


def with_split(df: DataFrame, test_percent: int = 20) -> DataFrame:
    """Reproducible split: xxhash64 (seed 42) of the row's own values, so identical
    rows land on the same side regardless of order or partitioning."""
    h = F.xxhash64(*[F.col(c) for c in df.columns])
    return df.withColumn("split", F.when(F.pmod(h, F.lit(100)) < test_percent, "test").otherwise("train"))
