import datetime as dt
import os

import pytest
from estatelake.operators.trends import price_at_request


def test_only_ended_months_count(spark):
    trends = spark.createDataFrame(
        [(dt.date(2026, 1, 1), "Giza", 10.0), (dt.date(2026, 2, 1), "Giza", 20.0), (dt.date(2026, 3, 1), "Giza", None),
         (dt.date(2026, 4, 1), "Giza", 40.0), (dt.date(2026, 1, 1), None, 5.0)], "month date, location string, median_price_per_sqm double")
    at = [dt.datetime(2026, 1, 31, 23, 59, 59), dt.datetime(2026, 2, 1), dt.datetime(2026, 2, 28, 23), dt.datetime(2026, 4, 30, 12), dt.datetime(2027, 1, 1)]
    asked = spark.createDataFrame([(i, "Giza", t) for i, t in enumerate(at)] + [(5, " Giza", at[-1]), (6, None, at[-1])],
                                  "id int, location string, received_at timestamp")
    got = {r.id: r.median_price_per_sqm for r in price_at_request(asked, trends).collect()}
    assert got == {0: None, 1: 10.0, 2: 10.0, 3: 20.0, 4: 40.0, 5: None, 6: None}
