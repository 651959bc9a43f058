from estatelake.operators import api


def test_records_keep_json_text_and_null_parents(spark):
    body = ('{"total": 120, "page": 1, "results": [{"id": 7, "title": "T", "unitArea": 108.5, '
            '"numberOfBedrooms": 2, "numberOfBathrooms": null, "hasOffer": true, "compound": null, '
            '"area": {"id": 1, "name": "New Cairo"}, "paymentPlan": null, "readyBy": "2029-01-17T00:00:00.000Z"}, '
            '{"id": 8, "title": "U", "paymentPlan": {"minPrice": 4690000}}]}')
    rows = [(1, "c", 1, 50, None, 200, body), (1, "c", 1, 50, None, 200, body),
            (2, "c", 2, 50, None, 200, '{"total": 5, "results": [{"id": 9'),
            (3, "c", 3, 50, None, 500, None)]
    df = spark.createDataFrame(rows, "response_id bigint, crawl_id string, page_no int, page_size int, "
                                     "fetched_at timestamp, http_status int, body string")
    flat = {r["id"]: r for r in api.flatten_records(api.api_records(df)).collect()}
    assert sorted(flat) == ["7", "8"]
    r = flat["7"]
    assert (r["area"], r["beds"], r["baths"], r["has_offer"], r["compound"], r["location"], r["price"],
            r["ready_by"]) == ("108.5", "2", None, "true", None, "New Cairo", None, "2029-01-17")
    bronze = api.api_bronze_rows(df).collect()
    assert sorted((b["title"], b["price"], b["bedrooms"]) for b in bronze) == [("T", None, "2"), ("U", "4690000", None)]
    bad = api.unparseable_bodies(df).first()
    assert (bad["responses"], bad["unparseable_bodies"]) == (2, 1)


def test_numbers_keep_their_text_and_bodies_are_whole(spark):
    from pyspark.sql import functions as F

    from estatelake.functions.json_text import read_object

    schema = "struct<a: string, b: array<struct<c: string>>>"
    cases = {
        '{"a": 12345678.0, "b": [{"c": 195.50}, {"c": -1e7}]}': ("12345678.0", ["195.50", "-1e7"]),
        '{"a": "from 5, \\"6\\": 7", "b": []}': ('from 5, "6": 7', []),
        ' {"a": true} ': ("true", None),
        '{"a": 1} junk': None, '{"a": 1}, {"a": 2}': None, '{"a": 1': None, '{"a": 01}': None, "[1]": None, "": None, None: None,
        '{"a": "' + '\\u0627' * 20000 + '", "b": [{"c": 3.10}]}': ("ا" * 20000, ["3.10"]),
    }
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(cases)], "i int, body string")
    got = {r.i: r.o for r in rows.select("i", read_object(F.col("body"), schema).alias("o")).collect()}
    for i, expected in enumerate(cases.values()):
        found = got[i] and (got[i].a, got[i].b if got[i].b is None else [x.c for x in got[i].b])
        assert found == expected, i
