import datetime as dt

import pytest
from pyspark.sql import functions as F

from estatelake.operators.bronze import land_bronze
from estatelake.operators.gold import gold_listings, location_summary
from estatelake.operators.replay import monthly_summaries
from estatelake.operators.silver import refresh_silver
from estatelake.plans.context import JobContext
from estatelake.plans.history import replay_market_history


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_each_month_equals_a_rebuild_from_what_was_known(spark, request, folder):
    ctx = JobContext(spark, request.getfixturevalue(folder))
    rows, responses = ctx.table("listing_rows").cache(), ctx.table("api_responses").cache()
    found = {}
    for r in replay_market_history(spark, ctx.data_dir).collect():
        found.setdefault(r.month, []).append(tuple(r)[1:])
    months = sorted(found)
    assert len(months) > 5 and months == [dt.date(months[0].year, months[0].month + i, 1) for i in range(len(months))]
    for month in months[::2] + months[-1:]:
        end = F.to_timestamp(F.lit(str((month + dt.timedelta(days=32)).replace(day=1))))
        bronze = land_bronze(rows.where(F.col("landed_at") < end), responses.where(F.col("fetched_at") < end))
        summary = location_summary(gold_listings(refresh_silver(bronze, ctx.aliases()), ctx.type_terms()))
        assert sorted(found[month], key=repr) == sorted(map(tuple, summary.collect()), key=repr)


def test_quiet_months_and_late_copies(spark):
    fields = "title string, price string, location string, area string, bedrooms string, bathrooms string, month date"
    day = lambda month: dt.date(2026, month, 1)
    villa = ("Villa", "100", "A, Cairo", "10", "2", "1")
    known = spark.createDataFrame([(*villa, day(1)), (*villa, day(3)), ("Flat", "300", "A, Cairo", "10", "2", "1", day(4)),
                                   ("Flat", None, None, None, None, None, day(5))], fields)
    aliases = spark.createDataFrame([], "alias string, canonical string")
    out = monthly_summaries(known, aliases).orderBy("month").collect()
    assert [(r.month.month, r.total_properties, r.avg_price) for r in out] == [
        (1, 1, 100.0), (2, 1, 100.0), (3, 1, 100.0), (4, 2, 200.0), (5, 2, 200.0)]
    assert monthly_summaries(known.limit(0), aliases).collect() == []
