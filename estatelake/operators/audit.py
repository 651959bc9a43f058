"""Crawl audit: a status and yield per stored page and API response, and each
crawl's progress against the total it announced.

Running totals go over ranges of page numbers, so a long crawl is never one task's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelake.functions.json_text import read_object
from estatelake.functions.numeric import round_ratio_2
from estatelake.operators import api as api_ops
from estatelake.operators import pages as page_ops

AUDIT_COLUMNS = ["kind", "id", "crawl_id", "page_no", "status", "items", "announced"]
RANGE_PAGES = 10_000
BEFORE_ALL = -(1 << 40)


def page_status(web_pages: DataFrame) -> DataFrame:
    """kind 'page': status (bad_status, no_script, no_count, empty, ok), items and announced count."""
    ok = web_pages.where(F.col("http_status") == 200).withColumn("html", F.coalesce("html", F.lit("")))
    facts = page_ops.page_facts(ok)
    c = F.col("cards")
    lines_cards = F.size(F.filter(c, lambda x: (x["element"] == "article") & (F.size(x["lines"]) >= 3)))
    titled = F.size(F.filter(c, lambda x: F.exists(x["title_c"], lambda v: v.isNotNull())))
    listings = read_object(F.col("next_data"), "struct<props:struct<pageProps:struct<searchResult:"
                           "struct<listings:array<string>>>>>")["props"]["pageProps"]["searchResult"]["listings"]
    non_empty = F.size(F.filter(listings, lambda e: F.coalesce(F.size(F.from_json(
        F.from_json(e, "struct<property:string>")["property"], "map<string,string>")) > 0, F.lit(False))))
    cards = (F.when(F.col("source") == "textcards", lines_cards)
             .when(F.col("source") == "labelled", titled)
             .when(F.col("source") == "embedded", F.coalesce(non_empty, F.lit(0)))
             .otherwise(F.size(c)))
    status = (F.when((F.col("source") == "embedded") & F.col("item_count").isNull(), "no_count")
              .when((F.col("source") == "embedded") & (F.trim("item_count").try_cast("bigint") == 0), "empty")
              .when((F.col("source") == "embedded") & F.col("next_data").isNull(), "no_script")
              .when((F.col("source") == "embedded") & (F.coalesce(F.size(listings), F.lit(0)) == 0), "empty")
              .when((F.col("source") != "embedded") & (cards == 0), "empty")
              .otherwise("ok"))
    good = facts.select(
        F.lit("page").alias("kind"), F.col("page_id").alias("id"), "crawl_id", "page_no", status.alias("status"),
        F.when(status == "ok", cards).otherwise(0).cast("int").alias("items"),
        F.when(F.col("source") == "embedded", F.trim(F.col("item_count")).try_cast("bigint")).alias("announced"))
    bad = web_pages.where(F.col("http_status") != 200).select(
        F.lit("page").alias("kind"), F.col("page_id").alias("id"), "crawl_id", "page_no",
        F.lit("bad_status").alias("status"), F.lit(0).alias("items"),
        F.when(F.col("source") == "embedded", F.lit(None).cast("bigint")).alias("announced"))
    return good.unionByName(bad)


def api_status(api_responses: DataFrame) -> DataFrame:
    """kind 'api': status (bad_status, bad_body, empty, ok), records and the body's total."""
    parsed = api_ops.with_parsed_body(api_ops.distinct_responses(api_responses))
    n = F.coalesce(F.size(F.col("parsed.results")), F.lit(0))
    status = (F.when(F.col("http_status") != 200, "bad_status")
              .when(~api_ops.body_parses(), "bad_body")
              .when(n == 0, "empty").otherwise("ok"))
    return parsed.select(
        F.lit("api").alias("kind"), F.col("response_id").alias("id"), "crawl_id", "page_no", status.alias("status"),
        F.when(status == "ok", n).otherwise(0).cast("int").alias("items"),
        F.when(F.col("http_status") == 200, F.trim(F.col("parsed.total")).try_cast("bigint")).alias("announced"))


def crawl_progress(statuses: DataFrame, range_pages: int = RANGE_PAGES) -> DataFrame:
    """counted (page not after the crawl's first empty page) and running percent of the announced total.

    Pages are summed up within ranges of ``range_pages`` page numbers, and each range starts from the total
    of those before it. Page numbers that are null come first, in a range of their own.
    """
    told = F.when(F.col("announced").isNotNull(), F.struct("page_no", "id", "announced"))
    crawls = statuses.groupBy("crawl_id").agg(F.min(F.when(F.col("status") == "empty", F.col("page_no"))).alias("_first_empty"),
                                              F.min(told)["announced"].alias("_total"))
    first = F.col("_first_empty")
    pages = _of_crawl(statuses, crawls, "crawl_id").withColumns({
        "counted": first.isNull() | (F.col("page_no") <= first),
        "_range": F.coalesce(F.floor(F.col("page_no") / range_pages), F.lit(BEFORE_ALL))})
    fetched = F.when(F.col("counted"), F.col("items")).otherwise(0)
    earlier = Window.partitionBy("crawl_id").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = pages.groupBy("crawl_id", "_range").agg(F.sum(fetched).alias("_sum")).select(
        "crawl_id", "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("crawl_id", "_range").orderBy("page_no", "id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = F.col("_before") + F.sum(fetched).over(within)
    pct = F.when(F.col("_total").isNull() | (F.col("_total") <= 0), F.lit(None)).otherwise(
        round_ratio_2(running * 100, F.col("_total")))
    return _of_crawl(pages, ranges, "crawl_id", "_range").select(
        "kind", "id", "crawl_id", "page_no", "status", "items", "counted", "announced", pct.alias("fetched_pct"))


def _of_crawl(pages: DataFrame, facts: DataFrame, *keys: str) -> DataFrame:
    """Add to each page the facts of its crawl or range; a null crawl id is a crawl like any other."""
    renamed = facts.withColumnsRenamed({k: f"_of{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_of{k}")) for k in keys]
    return pages.join(renamed, same).drop(*(f"_of{k}" for k in keys))


def audit(web_pages: DataFrame, api_responses: DataFrame) -> DataFrame:
    return crawl_progress(page_status(web_pages).unionByName(api_status(api_responses)).checkpoint(eager=True))
