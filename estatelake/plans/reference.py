"""Reference SQL texts (DuckDB dialect) that state what some jobs return.

They are used by the test-suite to check the Spark jobs against an independent
engine over the same input tables, registered as views under their names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _sql(name: str) -> str:
    return (_HERE / name).read_text()


# Bronze rows as common table expressions, then silver and gold on top of them.
BRONZE_CTES = _sql("bronze_listings.sql")
GOLD_LISTINGS_SQL = BRONZE_CTES + _sql("silver_gold.sql")
BRONZE_SQL = BRONZE_CTES + "SELECT source, title, price, location, area, bedrooms, bathrooms FROM bronze\n"


def over_bronze(select: str) -> str:
    """A query over the bronze rows, exposed to ``select`` as the relation ``b``."""
    return f"WITH b AS (\n{BRONZE_SQL}\n)\n{select}"


# Parsing rules shared by several reference queries (column text in, value out).
PRICE_EXPR = "TRY_CAST(regexp_replace({c}, '[^0-9.]', '', 'g') AS DOUBLE)"
AREA_FIRST_EXPR = "TRY_CAST(replace(regexp_extract({c}, '[0-9]+(,[0-9]{{3}})*(\\.[0-9]+)?', 0), ',', '') AS DOUBLE)"
BEDROOMS_EXPR = ("CASE WHEN lower({c}) IN ('studio', 'office') THEN 1 WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') "
                 "THEN TRY_CAST(trim({c}) AS INTEGER) END")
BATHROOMS_EXPR = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS INTEGER) END"
TOKEN_EXPR = ("lower(trim(CASE WHEN len(string_split(split_part({c}, chr(10) || '/' || chr(10), 1), ',')) >= 2 "
              "THEN string_split(split_part({c}, chr(10) || '/' || chr(10), 1), ',')[-2] "
              "ELSE string_split(split_part({c}, chr(10) || '/' || chr(10), 1), ',')[1] END))")


def over_gold(select: str) -> str:
    """A query over the gold rows, exposed to ``select`` as the relation ``g``."""
    return f"WITH g AS (\n{GOLD_LISTINGS_SQL}\n)\n{select}"


LOCATION_SUMMARY_SQL = over_gold("""
SELECT location, count(*) AS total_properties,
  CAST((sum(price)::HUGEINT * 200 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_price,
  CAST((sum(area)::HUGEINT * 200 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_area,
  CASE WHEN count(price_per_sqm) = 0 THEN NULL ELSE
    CAST((sum(CAST(round(price_per_sqm * 100) AS HUGEINT)) * 2 + count(price_per_sqm))
         // (2 * count(price_per_sqm)) AS DOUBLE) / 100 END AS avg_price_per_sqm,
  max(price) AS max_price, min(price) AS min_price
FROM g GROUP BY location ORDER BY total_properties DESC, location
""")

TYPE_SUMMARY_SQL = over_gold("""
SELECT property_type, count(*) AS total_properties,
  CAST((sum(price)::HUGEINT * 200 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_price_per_type,
  CAST((sum(area)::HUGEINT * 200 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_area_per_type
FROM g GROUP BY property_type ORDER BY total_properties DESC, property_type
""")

AREA_SEGMENT_SUMMARY_SQL = over_gold("""
SELECT area_segment, count(*) AS total_properties,
  CAST((sum(price)::HUGEINT * 200 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_price
FROM (SELECT price, CASE WHEN area < 100 THEN 'Small (<100 SQM)' WHEN area <= 200 THEN 'Medium (100-200 SQM)'
             WHEN area <= 400 THEN 'Large (200-400 SQM)' ELSE 'Luxury / Mega (>400 SQM)' END AS area_segment FROM g)
GROUP BY area_segment ORDER BY avg_price DESC, area_segment
""")

TOP_EXPENSIVE_SQL = over_gold("""
SELECT title, location, price, area FROM g
ORDER BY price DESC, area DESC, title ASC NULLS LAST, location ASC NULLS LAST LIMIT 50
""")

SILVER_LISTINGS_SQL = over_gold("SELECT title, price, area, bedrooms, bathrooms, location FROM g")

TYPE_COUNTS_SQL = over_gold("""
SELECT property_type, count(*) AS listings FROM g WHERE contains(lower(location), 'cairo') GROUP BY property_type
""")

MIN_PRICE_SQL = over_gold("""
SELECT min(price) AS min_price, count(*) AS listings FROM g
WHERE contains(lower(location), 'zayed') AND property_type = 'Villa'
""")

SAMPLE_LISTINGS_SQL = over_gold("""
SELECT CAST(row_number() OVER (ORDER BY price, area DESC, title NULLS LAST, location NULLS LAST,
            bedrooms NULLS LAST, bathrooms NULLS LAST) AS INTEGER) AS rank,
       title, location, price, area, bedrooms, bathrooms
FROM g WHERE property_type = 'Apartment' AND contains(lower(location), 'new cairo')
ORDER BY rank LIMIT 20
""")

AVERAGE_PRICE_SQL = over_gold("""
SELECT location, property_type, count(*) AS listings,
  CAST((sum(price)::HUGEINT * 200 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_price
FROM g GROUP BY location, property_type
""")

PRICE_RANGE_SQL = over_gold("""
SELECT location, title, price AS price_egp, area AS area_sqm FROM g
WHERE property_type = 'Apartment' AND price BETWEEN 2000000 AND 5000000
""")

CHEAPEST_SQL = over_gold("""
SELECT CAST(row_number() OVER (ORDER BY price, area DESC, title NULLS LAST, location NULLS LAST,
            bedrooms NULLS LAST, bathrooms NULLS LAST) AS INTEGER) AS rank,
       title, location, price, area, property_type
FROM g WHERE lower(trim(property_type)) = 'villa'
  AND (contains(lower(location), 'zayed') OR contains(lower(location), 'october')) AND price <= 20000000
ORDER BY rank LIMIT 10
""")

PRICE_PROFILE_SQL = over_gold("""
SELECT location, property_type, count(*) AS listings,
  quantile_cont(CAST(price AS DOUBLE), 0.5) AS median_price,
  quantile_cont(price_per_sqm, 0.5) AS median_price_per_sqm,
  min(price) AS min_price, max(price) AS max_price
FROM g GROUP BY location, property_type
""")

ANSWER_REQUESTS_SQL = over_gold("""
SELECT * FROM (WITH req AS (
  SELECT request_id, lower(trim(property_type)) AS t, min_price, max_price, min_area,
         list_filter(list_transform(coalesce(location_patterns, []), lambda p: lower(p)), lambda p: trim(p) <> '') AS pats
  FROM search_requests
), m AS (
  SELECT r.request_id, g.title, g.location, g.price, g.area, g.property_type,
    row_number() OVER (PARTITION BY r.request_id ORDER BY g.price, g.area DESC, g.title NULLS LAST,
                       g.location NULLS LAST, g.property_type NULLS LAST) AS rn
  FROM req r JOIN g ON (r.t IS NULL OR lower(trim(g.property_type)) = r.t)
   AND (len(r.pats) = 0 OR len(list_filter(r.pats, lambda p: contains(lower(g.location), p))) > 0)
   AND (r.min_price IS NULL OR g.price >= r.min_price) AND (r.max_price IS NULL OR g.price <= r.max_price)
   AND (r.min_area IS NULL OR g.area >= r.min_area)
)
SELECT request_id, CAST(rn AS INTEGER) AS rank, true AS matched, title, location, price, area, property_type FROM m WHERE rn <= 10
UNION ALL
SELECT request_id, NULL, false, NULL, NULL, NULL, NULL, NULL FROM search_requests
WHERE request_id NOT IN (SELECT request_id FROM m))
""")

_READY = ("(contains(lower(title), 'ready to move') OR contains(lower(title), 'ready-to-move') OR "
          "contains(lower(title), 'rtm') OR contains(lower(title), 'move in') OR contains(lower(title), 'move-in'))")
_COMPOUND = ("coalesce((SELECT name FROM compound_names WHERE contains(lower({t}.title), lower(name)) "
             "ORDER BY priority LIMIT 1), 'unknown')")

# Training input before the price trim: log price, repaired location, allowed types.
_TRAIN_START = """
t1 AS (
  SELECT title, price, area, bedrooms, bathrooms,
    CASE loc2 WHEN 'North Coast-sahel' THEN 'North Coast-Sahel' WHEN 'New Cairo - 5th Settlement' THEN 'New Cairo'
              ELSE loc2 END AS location,
    property_type, price_per_sqm, log_price
  FROM (SELECT *, ln(1 + price) AS log_price, regexp_replace(location, '^\\s+|\\s+$', '', 'g') AS loc2 FROM g)
  WHERE property_type NOT IN ('Building', 'Unknown')
), b AS (
  SELECT quantile_cont(price, 0.01) AS lo, quantile_cont(price, 0.99) AS hi FROM t1
), t2 AS (
  SELECT t1.* FROM t1, b WHERE price BETWEEN lo AND hi AND area > 0 AND price >= 5000 * area
), s AS (
  SELECT location, property_type, count(*) AS n, quantile_cont(log_price, 0.1) AS q10,
         quantile_cont(log_price, 0.9) AS q90 FROM t2 GROUP BY location, property_type
), t3 AS (
  SELECT t2.* FROM t2 JOIN s USING (location, property_type)
  WHERE log_price BETWEEN q10 - 1.5 * (q90 - q10) AND q90 + 1.5 * (q90 - q10)
), tf AS (
  SELECT *, CASE WHEN """ + _READY + """ THEN 1 ELSE 0 END AS is_ready, """ + _COMPOUND.format(t="t3") + """ AS compound
  FROM t3
)"""


def over_training(select: str) -> str:
    """A query over the training frame ``tf`` (and its intermediate steps)."""
    return f"WITH g AS (\n{GOLD_LISTINGS_SQL}\n), {_TRAIN_START}\n{select}"


TRAINING_FRAME_SQL = over_training(
    "SELECT title, price, area, bedrooms, bathrooms, location, property_type, price_per_sqm, log_price, "
    "CAST(is_ready AS INTEGER) AS is_ready, compound FROM tf")

TRIM_QUANTILES_SQL = over_training("""
SELECT b.lo AS q01, b.hi AS q99, (SELECT count(*) FROM t1) AS rows_before,
       (SELECT count(*) FROM t1 WHERE price BETWEEN b.lo AND b.hi) AS rows_kept FROM b
""")

SEGMENT_OUTLIERS_SQL = over_training("""
SELECT s.location, s.property_type, s.n, s.q10, s.q90, s.q10 - 1.5 * (s.q90 - s.q10) AS lower,
       s.q90 + 1.5 * (s.q90 - s.q10) AS upper,
       (SELECT count(*) FROM t2 WHERE t2.location = s.location AND t2.property_type = s.property_type
          AND NOT (t2.log_price BETWEEN s.q10 - 1.5 * (s.q90 - s.q10) AND s.q90 + 1.5 * (s.q90 - s.q10))) AS removed
FROM s
""")

COMPOUND_COVERAGE_SQL = over_training("""
SELECT count(*) FILTER (WHERE compound <> 'unknown') AS identified, count(*) AS total,
  CASE WHEN count(*) = 0 THEN NULL ELSE
    CAST((count(*) FILTER (WHERE compound <> 'unknown')::HUGEINT * 20000 + count(*)) // (2 * count(*)) AS DOUBLE) / 100
  END AS percent,
  count(DISTINCT compound) FILTER (WHERE compound <> 'unknown') AS compounds
FROM tf
""")

TOP_COMPOUNDS_BY_COUNT_SQL = over_training("""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, compound) AS INTEGER) AS rank, compound, count(*) AS listings
FROM tf WHERE compound <> 'unknown' GROUP BY compound ORDER BY rank LIMIT 25
""")

TOP_COMPOUNDS_BY_MEDIAN_SQL = over_training("""
SELECT CAST(row_number() OVER (ORDER BY m DESC, compound) AS INTEGER) AS rank, compound, m AS median_price,
       format('{:,}', CAST(round_even(m, 0) AS BIGINT)) AS median_text
FROM (SELECT compound, quantile_cont(CAST(price AS DOUBLE), 0.5) AS m FROM tf WHERE compound <> 'unknown'
      GROUP BY compound) ORDER BY rank LIMIT 10
""")

TITLE_FLAGS_SQL = over_gold("""
SELECT title, CAST(CASE WHEN """ + _READY + """ THEN 1 ELSE 0 END AS INTEGER) AS is_ready,
       """ + _COMPOUND.format(t="d") + """ AS compound
FROM (SELECT DISTINCT title FROM g) d
""")

_DQ = "(SELECT DISTINCT ON (question_id) question_id, query FROM questions)"

TAG_TYPES_SQL = f"""
SELECT DISTINCT q.question_id, t.target AS property_type
FROM {_DQ} q JOIN arabic_terms t ON t.kind = 'type' AND contains(q.query, t.term)
"""

_LOC_HITS = f"""
hits AS (
  SELECT q.question_id, t.term, t.target FROM {_DQ} q
  JOIN arabic_terms t ON t.kind = 'location' AND contains(q.query, t.term)
), kept AS (
  SELECT DISTINCT h.question_id, h.target FROM hits h
  WHERE NOT EXISTS (SELECT 1 FROM hits o WHERE o.question_id = h.question_id AND length(o.term) > length(h.term)
                    AND contains(o.term, h.term))
)"""

TAG_LOCATIONS_SQL = f"WITH {_LOC_HITS} SELECT question_id, target AS pattern FROM kept"

TRIAGE_SQL = f"""
WITH {_LOC_HITS}, ty AS (
  SELECT q.question_id, list_sort(list_distinct(list(t.target))) AS types FROM {_DQ} q
  JOIN arabic_terms t ON t.kind = 'type' AND contains(q.query, t.term) GROUP BY q.question_id
), lo AS (
  SELECT question_id, list_sort(list(target)) AS locations FROM kept GROUP BY question_id
), gr AS (SELECT DISTINCT lower(term) AS g FROM arabic_terms WHERE kind = 'greeting')
SELECT q.question_id,
  CASE WHEN q.query IS NULL OR trim(regexp_replace(q.query, '\\s', '', 'g')) = '' THEN 'empty'
       WHEN coalesce(len(ty.types), 0) = 0 AND coalesce(len(lo.locations), 0) = 0
        AND regexp_replace(regexp_replace(lower(q.query), '[!"#$%&''()*+,\\-./:;<=>?@\\[\\\\\\]^_`{{|}}~]', '', 'g'),
                           '^\\s+|\\s+$', '', 'g') IN (SELECT g FROM gr) THEN 'greeting'
       ELSE 'data' END AS route,
  coalesce(ty.types, []) AS types, coalesce(lo.locations, []) AS locations
FROM {_DQ} q LEFT JOIN ty USING (question_id) LEFT JOIN lo USING (question_id)
"""

APPEND_BRONZE_SQL = """
SELECT file_name, line_no, source, landed_at, title, price, location, area, bedrooms, bathrooms FROM listing_rows
"""

STREAM_BRONZE_SQL = """
SELECT file_name, line_no, source, scraped_at, landed_at, title, price, location, area, bedrooms, bathrooms
FROM listing_rows
"""

STREAM_LOCATION_COUNTS_SQL = """
SELECT CAST(scraped_at AT TIME ZONE 'UTC' AS DATE) AS scrape_date, source,
  count(*) FILTER (WHERE NOT (landed_at > scraped_at + INTERVAL 7 DAY)) AS on_time,
  count(*) FILTER (WHERE landed_at > scraped_at + INTERVAL 7 DAY) AS late
FROM listing_rows GROUP BY ALL
"""

_NULLIF = "nullif({c}, '') AS {c}"
READ_LISTING_CSV_SQL = "SELECT source, " + ", ".join(
    _NULLIF.format(c=c) for c in ["title", "price", "location", "area", "bedrooms", "bathrooms"]) + \
    ", CASE WHEN source = 'embedded' THEN nullif(property_type, '') END AS property_type FROM listing_rows"

READ_LISTING_WORKBOOKS_SQL = "SELECT " + ", ".join(
    _NULLIF.format(c=c) for c in ["title", "price", "location", "area", "bedrooms", "bathrooms"]) + \
    " FROM listing_rows WHERE source = 'textcards'"


LAND_BRONZE_SQL = BRONZE_SQL

DEDUPE_RAW_SQL = over_bronze("""
SELECT title, price, location, area, bedrooms, bathrooms, count(*) AS copies FROM b
GROUP BY title, price, location, area, bedrooms, bathrooms
""")

DEDUPE_FIRST_SQL = """
SELECT * FROM listing_rows
QUALIFY row_number() OVER (PARTITION BY source, title, price, location ORDER BY scraped_at, row_id) = 1
"""

PARSE_NUMBERS_SQL = f"""
SELECT row_id, {PRICE_EXPR.format(c='price')} AS price, {PRICE_EXPR.format(c='area')} AS area,
  {AREA_FIRST_EXPR.format(c='area')} AS area_first_number, {BEDROOMS_EXPR.format(c='bedrooms')} AS bedrooms,
  {BATHROOMS_EXPR.format(c='bathrooms')} AS bathrooms
FROM listing_rows
"""

CANONICAL_LOCATIONS_SQL = f"""
SELECT location, contains(lower(location), 'ago') AS is_garbage, {TOKEN_EXPR.format(c='location')} AS city_token,
  CASE WHEN contains(lower(location), 'ago') THEN 'UNKNOWN'
       ELSE coalesce((SELECT canonical FROM location_aliases WHERE alias = {TOKEN_EXPR.format(c='d.location')}),
                     array_to_string(list_transform(string_split({TOKEN_EXPR.format(c='location')}, ' '),
                                     lambda w: upper(w[1]) || lower(w[2:])), ' ')) END AS canonical
FROM (SELECT DISTINCT location FROM listing_rows WHERE location IS NOT NULL) d
"""

_REASON = f"""
  CASE WHEN p IS NULL THEN 'price_missing' WHEN a IS NULL THEN 'area_missing' WHEN location IS NULL THEN 'location_missing'
       WHEN bd IS NULL THEN 'bedrooms_missing' WHEN bt IS NULL THEN 'bathrooms_missing'
       WHEN p <= 0 OR a <= 0 OR bd <= 0 OR bt <= 0 THEN 'not_positive'
       WHEN p >= 9.2233720368547758e18 OR a >= 2147483648 THEN 'overflow' END"""
_PARSED_BRONZE = f"""
SELECT source, title, price, location, area, bedrooms, bathrooms, {PRICE_EXPR.format(c='price')} AS p,
  {AREA_FIRST_EXPR.format(c='area')} AS a, {BEDROOMS_EXPR.format(c='bedrooms')} AS bd,
  {BATHROOMS_EXPR.format(c='bathrooms')} AS bt FROM b"""

LAYER_COUNTS_SQL = over_bronze(f"""
SELECT source, count(*) AS bronze_rows,
  (SELECT count(*) FROM (SELECT DISTINCT title, price, location, area, bedrooms, bathrooms FROM b b2
                         WHERE b2.source = r.source)) AS distinct_rows,
  count(*) FILTER (WHERE reason IS NULL) AS valid_rows,
  count(*) FILTER (WHERE reason IS NULL AND contains(lower(location), 'ago')) AS unknown_location_rows
FROM (SELECT *, {_REASON} AS reason FROM ({_PARSED_BRONZE})) r GROUP BY source
""")

REJECT_REPORT_SQL = over_bronze(f"""
SELECT source, reason, count(*) AS rows
FROM (SELECT *, {_REASON} AS reason FROM ({_PARSED_BRONZE})) WHERE reason IS NOT NULL GROUP BY source, reason
""")

_API_RECORDS = """
resp AS (
  SELECT DISTINCT ON (response_id) response_id, body, fetched_at, page_no FROM api_responses WHERE http_status = 200
), ok AS (
  SELECT * FROM resp
  WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT' AND json_type(body::JSON, '$.results') = 'ARRAY'
), recs AS (
  SELECT response_id, fetched_at, page_no, CAST(u.i AS INTEGER) AS position, u.r AS r
  FROM ok, LATERAL (SELECT unnest(json_extract(body::JSON, '$.results[*]')) AS r,
                           generate_subscripts(json_extract(body::JSON, '$.results[*]'), 1) AS i) u
), flat AS (
  SELECT response_id, position, fetched_at, page_no,
    json_extract_string(r, '$.id') AS id, json_extract_string(r, '$.title') AS title,
    json_extract_string(r, '$.subtitle') AS subtitle, json_extract_string(r, '$.propertyType') AS property_type,
    json_extract_string(r, '$.finishing') AS finishing, json_extract_string(r, '$.unitArea') AS area,
    json_extract_string(r, '$.numberOfBedrooms') AS beds, json_extract_string(r, '$.numberOfBathrooms') AS baths,
    json_extract_string(r, '$.hasOffer') AS has_offer, json_extract_string(r, '$.saleType') AS sale_type,
    json_extract_string(r, '$.compound.name') AS compound, json_extract_string(r, '$.area.name') AS location,
    json_extract_string(r, '$.developer.name') AS developer,
    json_extract_string(r, '$.paymentPlan.minPrice') AS price,
    json_extract_string(r, '$.paymentPlan.minDownPayment') AS down_payment,
    json_extract_string(r, '$.paymentPlan.minInstallment') AS installment,
    json_extract_string(r, '$.paymentPlan.numberOfInstallmentYears') AS payment_years,
    json_extract_string(r, '$.paymentPlan.isCash') AS is_cash,
    left(json_extract_string(r, '$.readyBy'), 10) AS ready_by,
    json_extract_string(r, '$.hasMortgage') AS has_mortgage, json_extract_string(r, '$.selected') AS selected,
    json_extract_string(r, '$.paymentPlan.downPaymentPercentage') AS down_payment_pct,
    json_extract_string(r, '$.paymentPlan.frequency') AS payment_frequency
  FROM recs
)"""

FLATTEN_API_SQL = f"""WITH {_API_RECORDS}
SELECT response_id, position, id, title, subtitle, property_type, finishing, area, beds, baths, has_offer, sale_type,
  compound, location, developer, price, down_payment, installment, payment_years, is_cash, ready_by, has_mortgage,
  selected, down_payment_pct, payment_frequency FROM flat
"""

UPSERT_API_SQL = f"""WITH {_API_RECORDS}
SELECT id, response_id, fetched_at, title, property_type, area, beds, baths, compound, location, developer, price,
  down_payment, installment, payment_years, is_cash, ready_by, subtitle, finishing, has_offer, sale_type,
  has_mortgage, selected, down_payment_pct, payment_frequency
FROM flat WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_no DESC, position DESC) = 1
"""


SILVER_DROP_COUNTS_SQL = over_bronze(f"""
SELECT 'duplicate' AS step, (SELECT count(*) FROM b) - (SELECT count(*) FROM (SELECT DISTINCT title, price, location,
        area, bedrooms, bathrooms FROM b)) AS rows
UNION ALL
SELECT coalesce(reason, 'accepted'), count(*) FROM (
  SELECT *, {_REASON} AS reason FROM ({_PARSED_BRONZE.replace("FROM b", "FROM (SELECT DISTINCT 'x' AS source, title, price, location, area, bedrooms, bathrooms FROM b)")}))
GROUP BY 1
""")

TRAINING_FILTER_COUNTS_SQL = over_training("""
SELECT 'type' AS filter, (SELECT count(*) FROM g) - (SELECT count(*) FROM t1) AS rows_removed,
       (SELECT count(*) FROM t1) AS rows_kept
UNION ALL SELECT 'price_quantiles', (SELECT count(*) FROM t1) - (SELECT count(*) FROM t1, b WHERE price BETWEEN lo AND hi),
       (SELECT count(*) FROM t1, b WHERE price BETWEEN lo AND hi)
UNION ALL SELECT 'unit_price_floor', (SELECT count(*) FROM t1, b WHERE price BETWEEN lo AND hi) - (SELECT count(*) FROM t2),
       (SELECT count(*) FROM t2)
UNION ALL SELECT 'segment_outliers', (SELECT count(*) FROM t2) - (SELECT count(*) FROM t3), (SELECT count(*) FROM t3)
""")
