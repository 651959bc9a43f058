import datetime as dt

from estatelake.operators.trends import monthly_unit_prices


def test_months_are_compared_with_the_calendar_month_before(spark):
    jan, feb, apr = (dt.date(2026, m, 1) for m in (1, 2, 4))
    row = lambda month, title, price, area="100": (month, title, price, "Zayed, Giza", area, "2", "1")
    rows = [row(jan, "a", "1000"), row(jan, "a", "1000"), row(jan, "b", "3000"), row(feb, "a", "1000"),
            row(feb, None, "N/A"), row(apr, "c", "5000"), row(None, "d", "1000")]
    records = spark.createDataFrame(rows, "month date, title string, price string, location string, area string, "
                                          "bedrooms string, bathrooms string")
    aliases = spark.createDataFrame([("giza", "Giza"), ("zayed", "Sheikh Zayed")], "alias string, canonical string")
    got = {r.month: tuple(r)[2:] for r in monthly_unit_prices(records, aliases).collect()}
    assert got == {jan: (2, 20.0, None), feb: (1, 10.0, -50.0), apr: (1, 50.0, None)}
