-- Every landed response that yields no data, with the reason.
WITH sp AS (
  SELECT 'search_pages' AS source, CAST(page_offset AS VARCHAR) AS request, fetched_at, status,
    CASE WHEN status <> 200 THEN 'status'
         WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'unparseable'
         WHEN coalesce(json_type(body, '$.artists'), '') <> 'ARRAY' THEN 'no_artists' END AS reason
  FROM search_pages
),
dt AS (
  SELECT 'artist_details' AS source, id AS request, fetched_at, status,
    CASE WHEN status <> 200 THEN 'status'
         WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'unparseable' END AS reason
  FROM artist_details
)
SELECT * FROM sp WHERE reason IS NOT NULL UNION ALL SELECT * FROM dt WHERE reason IS NOT NULL
