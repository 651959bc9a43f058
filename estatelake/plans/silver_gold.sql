-- Continuation of bronze_listings.sql: raw dedupe, parsing, validation, canonical location,
-- property type and unit price. Views: location_aliases, type_terms.
, dist AS (
  SELECT DISTINCT title, price, location, area, bedrooms, bathrooms FROM bronze
), parsed AS (
  SELECT title, location,
    TRY_CAST(regexp_replace(price, '[^0-9.]', '', 'g') AS DOUBLE) AS p,
    TRY_CAST(replace(regexp_extract(area, '[0-9]+(,[0-9]{3})*(\.[0-9]+)?', 0), ',', '') AS DOUBLE) AS a,
    CASE WHEN lower(bedrooms) IN ('studio', 'office') THEN 1
         WHEN regexp_full_match(trim(bedrooms), '[+-]?[0-9]+') THEN TRY_CAST(trim(bedrooms) AS INTEGER) END AS b,
    CASE WHEN regexp_full_match(trim(bathrooms), '[+-]?[0-9]+') THEN TRY_CAST(trim(bathrooms) AS INTEGER) END AS t
  FROM dist
), valid AS (
  SELECT * FROM parsed
  WHERE p IS NOT NULL AND a IS NOT NULL AND location IS NOT NULL AND b IS NOT NULL AND t IS NOT NULL
    AND p > 0 AND a > 0 AND b > 0 AND t > 0 AND p < 9.2233720368547758e18 AND a < 2147483648
), tok AS (
  SELECT *, lower(trim(CASE WHEN len(parts) >= 2 THEN parts[len(parts) - 1] ELSE parts[1] END)) AS token
  FROM (SELECT *, string_split(split_part(location, chr(10) || '/' || chr(10), 1), ',') AS parts FROM valid)
), silver AS (
  SELECT title, CAST(trunc(p) AS BIGINT) AS price, CAST(trunc(a) AS INTEGER) AS area, b AS bedrooms, t AS bathrooms,
    CASE WHEN contains(lower(location), 'ago') THEN 'UNKNOWN'
         ELSE coalesce((SELECT canonical FROM location_aliases WHERE alias = token),
                       array_to_string(list_transform(string_split(token, ' '),
                                       lambda w: upper(w[1]) || lower(w[2:])), ' ')) END AS location
  FROM tok
), gold AS (
  SELECT *,
    coalesce((SELECT term FROM type_terms WHERE contains(lower(silver.title), lower(term)) ORDER BY priority LIMIT 1), 'Unknown') AS property_type,
    CASE WHEN area = 0 THEN NULL ELSE CAST((price::HUGEINT * 200 + area) // (2 * area) AS DOUBLE) / 100 END AS price_per_sqm
  FROM silver
)
SELECT title, price, area, bedrooms, bathrooms, location, property_type, price_per_sqm FROM gold
