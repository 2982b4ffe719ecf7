-- At most 2,000 listed artists in page order from absolute position 150, one landing per offset.
WITH pg AS (
  SELECT page_offset, fetched_at, body FROM search_pages
  WHERE status = 200 AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT' AND json_type(body, '$.artists') = 'ARRAY'
),
pf AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY page_offset ORDER BY fetched_at, body) AS rn FROM pg) WHERE rn = 1),
el AS (SELECT page_offset, fetched_at, json_extract(body, '$.artists[*]') AS lst FROM pf),
ex AS (SELECT page_offset, fetched_at, unnest(lst) AS a, generate_subscripts(lst, 1) - 1 AS position FROM el),
la AS (
  SELECT page_offset, fetched_at AS page_fetched_at, CAST(position AS INTEGER) AS position, a->>'$.id' AS artist_id,
    a->>'$.name' AS name, a->>'$."sort-name"' AS sort_name, a->>'$.type' AS type, a->>'$.country' AS country,
    CAST(a->>'$.score' AS INTEGER) AS score
  FROM ex
),
aw AS (
  SELECT CAST(row_number() OVER (ORDER BY page_offset, position) AS INTEGER) AS rank, page_offset, position, artist_id, name
  FROM (SELECT * FROM la WHERE page_offset + position >= 150 ORDER BY page_offset, position LIMIT 2000)
)
SELECT * FROM aw
