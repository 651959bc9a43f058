import datetime as dt

from estatelake.operators import audit
from estatelake.operators.pages import embedded_rows, layout_facts

PAGE = "page_id bigint, crawl_id string, page_no int, source string, url string, http_status int, fetched_at timestamp, html string"
RESPONSE = "response_id bigint, crawl_id string, page_no int, page_size int, fetched_at timestamp, http_status int, body string"


def embedded(count, listings):
    meta = "" if count is None else f'<meta itemprop="numberOfItems" content="{count}">'
    script = "" if listings is None else (
        '<script id="__NEXT_DATA__">{"props": {"pageProps": {"searchResult": {"listings": [' + listings + "]}}}}</script>")
    return f"<html><head>{meta}</head><body>{script}</body></html>"


def test_status_and_progress_of_small_crawls(spark):
    now, home = dt.datetime(2026, 1, 1), '{"property": {"title": "A"}}'
    htmls = [(200, embedded(8, f"{home}, {home}, {{\"property\": null}}")), (200, embedded(8, home)), (500, None),
             (200, embedded(8, "")), (200, embedded(8, home)), (200, embedded(None, None)), (200, embedded(0, None)),
             (200, embedded(8, None))]
    pages = spark.createDataFrame([(i, "p", i, "embedded", "u", status, now, html)
                                   for i, (status, html) in enumerate(htmls, 1)], PAGE)
    bodies = ['{"total": 4, "results": [{"id": 1}, {"id": 2}]}', '{"total": 4, "results": [{"id": 3}', '{"total": 4}']
    responses = spark.createDataFrame([(i, "a", i, 50, now, 200, b) for i, b in enumerate(bodies, 1)], RESPONSE)
    got = {(r.kind, r.id): (r.status, r.items, r.counted, r.fetched_pct) for r in audit.audit(pages, responses).collect()}
    assert got == {
        ("page", 1): ("ok", 2, True, 25.0), ("page", 2): ("ok", 1, True, 37.5), ("page", 3): ("bad_status", 0, True, 37.5),
        ("page", 4): ("empty", 0, True, 37.5), ("page", 5): ("ok", 1, False, 37.5), ("page", 6): ("no_count", 0, False, 37.5),
        ("page", 7): ("empty", 0, False, 37.5), ("page", 8): ("no_script", 0, False, 37.5),
        ("api", 1): ("ok", 2, True, 50.0), ("api", 2): ("bad_body", 0, True, 50.0), ("api", 3): ("empty", 0, True, 50.0)}


def test_audit_and_extraction_read_the_same_json(spark):
    whole = embedded(8, '{"property": {"title": "A"}}')
    htmls = [whole, whole.replace("</script>", " and more</script>"), whole.replace("]}}}}", "]}}}")]
    rows = spark.createDataFrame([(i, "p", i, "embedded", "u", 200, None, html) for i, html in enumerate(htmls)], PAGE)
    got = {r.id: (r.status, r.items) for r in audit.page_status(rows).collect()}
    assert got == {0: ("ok", 1), 1: ("empty", 0), 2: ("empty", 0)}
    assert [r.page_id for r in embedded_rows(layout_facts(rows, "embedded")).collect()] == [0]


def test_page_ranges_do_not_change_the_running_totals(spark):
    rows = [("page", i, crawl, None if i == 3 else i // 2, "empty" if i == 37 else "ok", i % 5, 90 if i in (8, 9) else None)
            for i in range(40) for crawl in ("a", None)]
    statuses = spark.createDataFrame(rows, "kind string, id bigint, crawl_id string, page_no int, status string, items int, announced bigint")
    got = {(r.crawl_id, r.id): (r.counted, r.fetched_pct) for r in audit.crawl_progress(statuses, range_pages=4).collect()}
    expected = {}
    for crawl in ("a", None):
        total = 0
        for row in sorted((r for r in rows if r[2] == crawl), key=lambda r: (r[3] is not None, r[3] or 0, r[1])):
            counted = None if row[3] is None else row[3] <= 18
            total += row[5] if counted else 0
            expected[crawl, row[1]] = (counted, round(total * 100 / 90 + 1e-9, 2))
    assert got == expected
