-- Extracted artist rows per non-null type.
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
),
cd AS (SELECT id, fetched_at, body FROM artist_details WHERE status = 200 AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'),
ld AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, body DESC) AS rn FROM cd) WHERE rn = 1),
fa AS (SELECT coalesce(body->>'$.id', '') AS artist_id, coalesce(body->>'$.name', '') AS name,
    coalesce(body->>'$."sort-name"', '') AS sort_name, coalesce(body->>'$.type', '') AS type,
    coalesce(body->>'$.country', 'N/A') AS country, coalesce(body->>'$."begin-area".name', 'N/A') AS begin_area,
    coalesce(body->>'$."life-span".begin', 'N/A') AS begin_date, coalesce(body->>'$."life-span".end', 'N/A') AS end_date,
    coalesce(array_to_string(list_transform(json_extract(body, '$.genres[*]'), lambda e: e->>'$.name'), ', '), '') AS genres, coalesce(array_to_string(list_transform(json_extract(body, '$.tags[*]'), lambda e: e->>'$.name'), ', '), '') AS tags,
    coalesce(array_to_string(list_transform(json_extract(body, '$."release-groups"[*]'), lambda e: e->>'$.title'), ', '), '') AS release_groups, ld.fetched_at AS timestamp FROM la JOIN ld ON la.artist_id = ld.id),
xa AS (SELECT
    CASE WHEN "artist_id" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "artist_id" END AS "artist_id",
    CASE WHEN "name" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "name" END AS "name",
    CASE WHEN "sort_name" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "sort_name" END AS "sort_name",
    CASE WHEN "type" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "type" END AS "type",
    CASE WHEN "country" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "country" END AS "country",
    CASE WHEN "begin_area" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "begin_area" END AS "begin_area",
    CASE WHEN "begin_date" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "begin_date" END AS "begin_date",
    CASE WHEN "end_date" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "end_date" END AS "end_date",
    CASE WHEN "genres" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "genres" END AS "genres",
    CASE WHEN "tags" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "tags" END AS "tags",
    CASE WHEN "release_groups" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "release_groups" END AS "release_groups",
    "timestamp"
  FROM fa)
SELECT type, count(*) AS rows FROM xa WHERE type IS NOT NULL GROUP BY type
