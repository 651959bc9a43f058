"""Extraction of listings from stored search pages.

One ``mapInArrow`` pass parses every page once (the only Python in the path,
vectorised per Arrow batch and parallel across pages); it emits the raw
per-card facts. The portal rules that turn facts into fields are Spark
expressions: selector fallbacks, span filling, line parsing, JSON decoding.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelake.functions.json_text import read_object
from estatelake.functions.page_extract import extract_page
from estatelake.session import ship_code

CARD_SCHEMA = (
    "struct<position:int, element:string, title:string, price:string, location:string, area:string, "
    "bedrooms:string, bathrooms:string, title_c:array<string>, price_c:array<string>, "
    "location_c:array<string>, area_c:array<string>, bedrooms_c:array<string>, bathrooms_c:array<string>, "
    "spans:array<struct<label:string, text:string>>, lines:array<string>>"
)
FACTS_SCHEMA = (
    f"page_id bigint, crawl_id string, page_no int, source string, cards array<{CARD_SCHEMA}>, "
    "next_data string, item_count string"
)
_STR_LIST = pa.list_(pa.string())
_ARROW_CARD = pa.struct([
    ("position", pa.int32()), ("element", pa.string()), ("title", pa.string()), ("price", pa.string()),
    ("location", pa.string()), ("area", pa.string()), ("bedrooms", pa.string()), ("bathrooms", pa.string()),
    ("title_c", _STR_LIST), ("price_c", _STR_LIST), ("location_c", _STR_LIST), ("area_c", _STR_LIST),
    ("bedrooms_c", _STR_LIST), ("bathrooms_c", _STR_LIST),
    ("spans", pa.list_(pa.struct([("label", pa.string()), ("text", pa.string())]))), ("lines", _STR_LIST),
])
_ARROW_FACTS = pa.schema([
    ("page_id", pa.int64()), ("crawl_id", pa.string()), ("page_no", pa.int32()), ("source", pa.string()),
    ("cards", pa.list_(_ARROW_CARD)), ("next_data", pa.string()), ("item_count", pa.string()),
])
FIELDS = ["title", "price", "location", "area", "bedrooms", "bathrooms"]


OUTPUT_CHUNK = 256  # pages per output batch, so parsed cards never pile up for a whole input batch


def _extract_batches(batches):
    for batch in batches:
        ids, crawls, nos, sources, htmls = (batch.column(c) for c in ("page_id", "crawl_id", "page_no", "source",
                                                                      "html"))
        rows = []
        for i in range(batch.num_rows):
            source = sources[i].as_py()
            facts = extract_page(source, htmls[i].as_py())
            rows.append({"page_id": ids[i].as_py(), "crawl_id": crawls[i].as_py(), "page_no": nos[i].as_py(),
                         "source": source, **facts})
            if len(rows) >= OUTPUT_CHUNK:
                yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_FACTS)
                rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_FACTS)


def fetched_pages(web_pages: DataFrame, source: str | None = None) -> DataFrame:
    """Pages that were fetched successfully (status 200, html present), optionally of one layout."""
    ok = web_pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())
    return ok.where(F.col("source") == source) if source else ok


def page_facts(pages: DataFrame) -> DataFrame:
    """Parse every page once: cards (or text lines), embedded JSON text and item count."""
    ship_code()
    return pages.select("page_id", "crawl_id", "page_no", "source", "html").mapInArrow(
        _extract_batches, FACTS_SCHEMA)


def _cards(facts: DataFrame) -> DataFrame:
    return facts.select("page_id", "crawl_id", "page_no", "source", F.explode("cards").alias("c"))


def positional_rows(facts: DataFrame) -> DataFrame:
    return _cards(facts.where(F.col("source") == "positional")).select(
        "page_id", "crawl_id", "page_no", "source", F.col("c.position").alias("position"),
        *[F.col("c." + f).alias(f) for f in FIELDS])


def _first_present(arr: Column) -> Column:
    return F.get(F.filter(arr, lambda x: x.isNotNull()), 0)


def fill_from_spans(area: Column, bedrooms: Column, bathrooms: Column, spans: Column) -> Column:
    """Fill NULL area, bedrooms, bathrooms from spans in order; a span fills at most one
    field, tried as area ('area' label, 'm²' / 'sqft' text), bedrooms ('bed'), bathrooms ('bath')."""
    init = F.struct(area.alias("area"), bedrooms.alias("bedrooms"), bathrooms.alias("bathrooms"))

    def has(s, word_label: str, words_text: list[str]) -> Column:
        lab = F.coalesce(F.lower(s["label"]).contains(word_label), F.lit(False))
        txt = F.lit(False)
        for w in words_text:
            txt = txt | F.lower(s["text"]).contains(w)
        return lab | txt

    def step(acc, s):
        to_area = acc["area"].isNull() & has(s, "area", ["m²", "sqft"])
        to_beds = acc["bedrooms"].isNull() & has(s, "bed", ["bed"])
        to_baths = acc["bathrooms"].isNull() & has(s, "bath", ["bath"])
        return (F.when(to_area, F.struct(s["text"].alias("area"), acc["bedrooms"].alias("bedrooms"),
                                         acc["bathrooms"].alias("bathrooms")))
                .when(to_beds, F.struct(acc["area"].alias("area"), s["text"].alias("bedrooms"),
                                        acc["bathrooms"].alias("bathrooms")))
                .when(to_baths, F.struct(acc["area"].alias("area"), acc["bedrooms"].alias("bedrooms"),
                                         s["text"].alias("bathrooms")))
                .otherwise(acc))

    return F.aggregate(spans, init, step)


def labelled_candidates(facts: DataFrame) -> DataFrame:
    """Labelled cards with each field taken from the first selector that yields a value (before filling)."""
    cards = _cards(facts.where(F.col("source") == "labelled"))
    return cards.select(
        "page_id", "crawl_id", "page_no", "source", F.col("c.position").alias("position"),
        *[_first_present(F.col(f"c.{f}_c")).alias(f) for f in FIELDS], F.col("c.spans").alias("spans"),
    ).where(F.col("title").isNotNull())


def labelled_rows(facts: DataFrame) -> DataFrame:
    cands = labelled_candidates(facts)
    filled = fill_from_spans(F.col("area"), F.col("bedrooms"), F.col("bathrooms"), F.col("spans"))
    return cands.withColumn("_f", filled).select(
        "page_id", "crawl_id", "page_no", "source", "position", "title", "price", "location",
        F.col("_f.area").alias("area"), F.col("_f.bedrooms").alias("bedrooms"),
        F.col("_f.bathrooms").alias("bathrooms"))


# Tokens removed from labelled-card prices before reading the number (case as written).
PRICE_TOKENS = [",", "EGP", "From"]


def strip_price_tokens(price: Column) -> Column:
    """Price text without commas, 'EGP' and 'From', white space trimmed, read as a number;
    anything else (``EGP 1.5M``, NULL) gives NULL."""
    stripped = F.regexp_replace(F.regexp_replace(price, "|".join(PRICE_TOKENS), ""), r"(?U)^\s+|\s+$", "")
    number = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    return F.when(stripped.rlike(number), stripped.try_cast("double"))


def card_lines(facts: DataFrame) -> DataFrame:
    """Text-card elements (article, and li wrapping one) with at least three lines."""
    cards = _cards(facts.where(F.col("source") == "textcards"))
    return cards.select("page_id", "crawl_id", "page_no", "source", F.col("c.position").alias("position"),
                        F.col("c.element").alias("element"), F.col("c.lines").alias("lines")).where(
        F.size("lines") >= 3)


def _digits_before(text: Column, word: str) -> Column:
    found = F.regexp_extract(text, r"(?iU)(\d+)\s*" + word, 1)
    return F.when(found == "", F.lit("N/A")).otherwise(found)


def parse_card_lines(lines_df: DataFrame) -> DataFrame:
    """Price (first line with 'EGP'), title (longest line, first on ties), location
    (second-to-last line), rooms and area (digits before bed/bath/m²); 'N/A' when absent."""
    lines = F.col("lines")
    joined = F.array_join(lines, "\n")
    longest = F.aggregate(lines, F.lit(None).cast("string"),
                          lambda acc, x: F.when(acc.isNull() | (F.length(x) > F.length(acc)), x).otherwise(acc))
    return lines_df.select(
        "page_id", "crawl_id", "page_no", "source", "position", "element",
        F.coalesce(longest, F.lit("N/A")).alias("title"),
        F.coalesce(F.get(F.filter(lines, lambda l: l.contains("EGP")), 0), F.lit("N/A")).alias("price"),
        F.coalesce(F.try_element_at(lines, F.lit(-2)), F.lit("N/A")).alias("location"),
        _digits_before(joined, "m²").alias("area"),
        _digits_before(joined, "beds?").alias("bedrooms"),
        _digits_before(joined, "baths?").alias("bathrooms"),
    )


_LISTING_SCHEMA = (
    "struct<title:string, price:struct<value:string>, location:struct<full_name:string>, "
    "size:struct<value:string>, property_type:string, bedrooms:string, bathrooms:string>"
)


def embedded_rows(facts: DataFrame) -> DataFrame:
    """Listings of the __NEXT_DATA__ document; elements without a non-empty property are skipped."""
    doc = read_object(F.col("next_data"), "struct<props:struct<pageProps:struct<searchResult:"
                      "struct<listings:array<string>>>>>")
    pages = facts.where((F.col("source") == "embedded") & F.col("next_data").isNotNull()).select(
        "page_id", "crawl_id", "page_no", "source", doc["props"]["pageProps"]["searchResult"]["listings"].alias("l"))
    # The outer form reads the document once; the inner one adds filters that would read it again.
    elems = pages.select("page_id", "crawl_id", "page_no", "source",
                         F.posexplode_outer("l").alias("p0", "elem"))
    prop_text = F.from_json(F.col("elem"), "struct<property:string>")["property"]
    with_prop = elems.withColumn("_prop", prop_text).where(
        F.col("_prop").isNotNull() & (F.size(F.from_json(F.col("_prop"), "map<string,string>")) > 0))
    p = F.from_json(F.col("_prop"), _LISTING_SCHEMA)
    return with_prop.select(
        "page_id", "crawl_id", "page_no", "source", (F.col("p0") + 1).cast("int").alias("position"),
        p["title"].alias("title"), p["price"]["value"].alias("price"), p["location"]["full_name"].alias("location"),
        p["size"]["value"].alias("area"), p["bedrooms"].alias("bedrooms"), p["bathrooms"].alias("bathrooms"),
        p["property_type"].alias("property_type"))


EXTRACTED_COLUMNS = ["page_id", "crawl_id", "page_no", "source", "position", "title", "price", "location", "area",
                     "bedrooms", "bathrooms", "property_type"]


def layout_facts(web_pages: DataFrame, layout: str) -> DataFrame:
    """Facts of the fetched pages of one layout; the layout filter runs before parsing,
    so every page is parsed exactly once across layouts."""
    return page_facts(fetched_pages(web_pages, layout))


def all_listings(web_pages: DataFrame) -> DataFrame:
    """Rows of every layout in one shape; property_type only from embedded pages."""
    none = F.lit(None).cast("string").alias("property_type")
    parts = [
        positional_rows(layout_facts(web_pages, "positional")).select(*EXTRACTED_COLUMNS[:-1], none),
        labelled_rows(layout_facts(web_pages, "labelled")).select(*EXTRACTED_COLUMNS[:-1], none),
        parse_card_lines(card_lines(layout_facts(web_pages, "textcards"))).select(*EXTRACTED_COLUMNS[:-1], none),
        embedded_rows(layout_facts(web_pages, "embedded")).select(*EXTRACTED_COLUMNS),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
