-- One row per artist entry of every counted search page (200, JSON object with an artists array).
WITH pg AS (
  SELECT page_offset, fetched_at, body FROM search_pages
  WHERE status = 200 AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT' AND json_type(body, '$.artists') = 'ARRAY'
),
el AS (SELECT page_offset, fetched_at, json_extract(body, '$.artists[*]') AS lst FROM pg),
ex AS (SELECT page_offset, fetched_at, unnest(lst) AS a, generate_subscripts(lst, 1) - 1 AS position FROM el),
la AS (
  SELECT page_offset, fetched_at AS page_fetched_at, CAST(position AS INTEGER) AS position, a->>'$.id' AS artist_id,
    a->>'$.name' AS name, a->>'$."sort-name"' AS sort_name, a->>'$.type' AS type, a->>'$.country' AS country,
    CAST(a->>'$.score' AS INTEGER) AS score
  FROM ex
)
SELECT * FROM la
