-- Reference SQL (DuckDB): the bronze rows (portal rows plus records of distinct, parseable 200 API
-- responses) as common table expressions; a query over them follows. Views: listing_rows, api_responses.
WITH resp AS (
  SELECT DISTINCT ON (response_id) response_id, body FROM api_responses WHERE http_status = 200
), ok AS (
  SELECT body FROM resp
  WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT' AND json_type(body::JSON, '$.results') = 'ARRAY'
), recs AS (
  SELECT unnest(json_extract(body::JSON, '$.results[*]')) AS r FROM ok
), bronze AS (
  SELECT source, title, price, location, area, bedrooms, bathrooms FROM listing_rows
  UNION ALL
  SELECT 'api', json_extract_string(r, '$.title'), json_extract_string(r, '$.paymentPlan.minPrice'),
         json_extract_string(r, '$.area.name'), json_extract_string(r, '$.unitArea'),
         json_extract_string(r, '$.numberOfBedrooms'), json_extract_string(r, '$.numberOfBathrooms')
  FROM recs
)
