-- Ten most frequent values of each charted column, ranked by count then value.
WITH tt AS (
  SELECT
    "row_no",
    CASE WHEN "track_id" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "track_id" END AS "track_id",
    CASE WHEN "artists" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "artists" END AS "artists",
    CASE WHEN "album_name" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "album_name" END AS "album_name",
    CASE WHEN "track_name" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "track_name" END AS "track_name",
    "popularity",
    "duration_ms",
    "explicit",
    CASE WHEN CAST("danceability" AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE "danceability" END AS "danceability",
    CASE WHEN CAST("energy" AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE "energy" END AS "energy",
    "key",
    CASE WHEN CAST("loudness" AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE "loudness" END AS "loudness",
    "mode",
    CASE WHEN CAST("speechiness" AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE "speechiness" END AS "speechiness",
    CASE WHEN CAST("acousticness" AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE "acousticness" END AS "acousticness",
    CASE WHEN CAST("instrumentalness" AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE "instrumentalness" END AS "instrumentalness",
    CASE WHEN CAST("liveness" AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE "liveness" END AS "liveness",
    CASE WHEN CAST("valence" AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE "valence" END AS "valence",
    CASE WHEN CAST("tempo" AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE "tempo" END AS "tempo",
    "time_signature",
    CASE WHEN "track_genre" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "track_genre" END AS "track_genre"
  FROM tracks
),
nf AS (SELECT * FROM tt WHERE "row_no" IS NOT NULL AND "track_id" IS NOT NULL AND "artists" IS NOT NULL AND "album_name" IS NOT NULL AND "track_name" IS NOT NULL AND "popularity" IS NOT NULL AND "duration_ms" IS NOT NULL AND "explicit" IS NOT NULL AND "danceability" IS NOT NULL AND "energy" IS NOT NULL AND "key" IS NOT NULL AND "loudness" IS NOT NULL AND "mode" IS NOT NULL AND "speechiness" IS NOT NULL AND "acousticness" IS NOT NULL AND "instrumentalness" IS NOT NULL AND "liveness" IS NOT NULL AND "valence" IS NOT NULL AND "tempo" IS NOT NULL AND "time_signature" IS NOT NULL AND "track_genre" IS NOT NULL),
nt AS (
  SELECT
    "year",
    CASE WHEN "title" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "title" END AS "title",
    CASE WHEN "published_at" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "published_at" END AS "published_at",
    CASE WHEN "updated_at" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "updated_at" END AS "updated_at",
    CASE WHEN "category" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "category" END AS "category",
    CASE WHEN "nominee" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "nominee" END AS "nominee",
    CASE WHEN "artist" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "artist" END AS "artist",
    CASE WHEN "workers" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "workers" END AS "workers",
    CASE WHEN "img" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "img" END AS "img",
    "winner"
  FROM nominations
),
nn AS (SELECT * FROM nt WHERE "year" IS NOT NULL AND "title" IS NOT NULL AND "published_at" IS NOT NULL AND "updated_at" IS NOT NULL AND "category" IS NOT NULL AND "nominee" IS NOT NULL AND "artist" IS NOT NULL AND "workers" IS NOT NULL AND "img" IS NOT NULL AND "winner" IS NOT NULL),
pg AS (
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
src AS (
  SELECT 'tracks.artists' AS source, artists AS value FROM nf UNION ALL SELECT 'tracks.album_name', album_name FROM nf
  UNION ALL SELECT 'tracks.track_name', track_name FROM nf UNION ALL SELECT 'tracks.track_genre', track_genre FROM nf
  UNION ALL SELECT 'nominations.category', category FROM nn UNION ALL SELECT 'nominations.nominee', nominee FROM nn
  UNION ALL SELECT 'nominations.artist', artist FROM nn UNION ALL SELECT 'artists.country', country FROM xa
),
c AS (SELECT source, value, count(*) AS rows FROM src WHERE value IS NOT NULL GROUP BY source, value),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY source ORDER BY rows DESC, value) AS INTEGER) AS rank FROM c)
SELECT source, rank, value, rows FROM r WHERE rank <= 10
