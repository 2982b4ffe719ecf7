-- Count, mean, extremes and interpolated quartiles of clean artists' begin and end dates (as
-- midnight) and fetch times, on epoch microseconds truncated to whole microseconds.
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
  FROM fa),
one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY artist_id) AS rn FROM xa WHERE artist_id IS NOT NULL AND name IS NOT NULL) WHERE rn = 1),
low AS (SELECT lower("artist_id") AS "artist_id", lower("name") AS "name", lower("sort_name") AS "sort_name", lower("type") AS "type", lower("country") AS "country", lower("begin_area") AS "begin_area", lower("begin_date") AS "begin_date", lower("end_date") AS "end_date", lower("genres") AS "genres", lower("tags") AS "tags", lower("release_groups") AS "release_groups", "timestamp" FROM one),
ca AS (SELECT CASE WHEN "artist_id" = 'n/a' THEN '' ELSE "artist_id" END AS artist_id, CASE WHEN "name" = 'n/a' THEN '' ELSE "name" END AS name, CASE WHEN "sort_name" = 'n/a' THEN '' ELSE "sort_name" END AS sort_name, CASE WHEN "type" = 'n/a' THEN '' ELSE "type" END AS type,
  CASE WHEN "country" = 'n/a' THEN '' ELSE "country" END AS country, CASE WHEN "begin_area" = 'n/a' THEN '' ELSE "begin_area" END AS begin_area, CASE WHEN regexp_full_match("begin_date", '[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?') AND substr("begin_date", 1, 4) <> '0000' THEN try_cast(CASE length("begin_date") WHEN 4 THEN "begin_date" || '-01-01' WHEN 7 THEN "begin_date" || '-01' ELSE "begin_date" END AS DATE) END AS begin_date, CASE WHEN regexp_full_match("end_date", '[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?') AND substr("end_date", 1, 4) <> '0000' THEN try_cast(CASE length("end_date") WHEN 4 THEN "end_date" || '-01-01' WHEN 7 THEN "end_date" || '-01' ELSE "end_date" END AS DATE) END AS end_date,
  CASE WHEN "genres" = 'n/a' THEN '' ELSE "genres" END AS genres, CASE WHEN "tags" = 'n/a' THEN '' ELSE "tags" END AS tags, CASE WHEN "release_groups" = 'n/a' THEN '' ELSE "release_groups" END AS release_groups, timestamp FROM low),
l AS (
  SELECT 'begin_date' AS column_name, epoch_us(CAST(begin_date AS TIMESTAMP)) AS us FROM ca
  UNION ALL SELECT 'end_date', epoch_us(CAST(end_date AS TIMESTAMP)) FROM ca
  UNION ALL SELECT 'timestamp', epoch_us(timestamp) FROM ca
),
s AS (SELECT column_name, count(us) AS count, sum(CAST(us AS HUGEINT)) AS sm, min(us) AS mn, quantile_cont(CAST(us AS DOUBLE), 0.25) AS p25,
  quantile_cont(CAST(us AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(us AS DOUBLE), 0.75) AS p75, max(us) AS mx FROM l GROUP BY column_name)
SELECT column_name, count,
  make_timestamp(CAST(sm // count AS BIGINT)) AS mean, make_timestamp(mn) AS min,
  make_timestamp(CAST(trunc(p25) AS BIGINT)) AS p25, make_timestamp(CAST(trunc(p50) AS BIGINT)) AS p50,
  make_timestamp(CAST(trunc(p75) AS BIGINT)) AS p75, make_timestamp(mx) AS max
FROM s
