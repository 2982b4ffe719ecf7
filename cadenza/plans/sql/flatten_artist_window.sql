-- The artists chosen by the 2,000-artist window, each with its detail document.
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
),
cd AS (SELECT id, fetched_at, body FROM artist_details WHERE status = 200 AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'),
ld AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, body DESC) AS rn FROM cd) WHERE rn = 1)
SELECT aw.rank, coalesce(body->>'$.id', '') AS artist_id, coalesce(body->>'$.name', '') AS name,
    coalesce(body->>'$."sort-name"', '') AS sort_name, coalesce(body->>'$.type', '') AS type,
    coalesce(body->>'$.country', 'N/A') AS country, coalesce(body->>'$."begin-area".name', 'N/A') AS begin_area,
    coalesce(body->>'$."life-span".begin', 'N/A') AS begin_date, coalesce(body->>'$."life-span".end', 'N/A') AS end_date,
    coalesce(array_to_string(list_transform(json_extract(body, '$.genres[*]'), lambda e: e->>'$.name'), ', '), '') AS genres, coalesce(array_to_string(list_transform(json_extract(body, '$.tags[*]'), lambda e: e->>'$.name'), ', '), '') AS tags,
    coalesce(array_to_string(list_transform(json_extract(body, '$."release-groups"[*]'), lambda e: e->>'$.title'), ', '), '') AS release_groups, ld.fetched_at AS timestamp FROM aw JOIN ld ON aw.artist_id = ld.id
