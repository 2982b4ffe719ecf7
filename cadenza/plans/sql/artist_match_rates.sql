-- Enrichment coverage: clean tracks matched by artist, by nominee, by any award, and to an
-- artist record, with their shares of all clean tracks.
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
dd AS (SELECT min(row_no) AS row_no, "track_id", "artists", "album_name", "track_name", "popularity", "duration_ms", "explicit", "danceability", "energy", "key", "loudness", "mode", "speechiness", "acousticness", "instrumentalness", "liveness", "valence", "tempo", "time_signature", "track_genre" FROM nf GROUP BY "track_id", "artists", "album_name", "track_name", "popularity", "duration_ms", "explicit", "danceability", "energy", "key", "loudness", "mode", "speechiness", "acousticness", "instrumentalness", "liveness", "valence", "tempo", "time_signature", "track_genre"),
lc AS (SELECT "row_no", lower("track_id") AS "track_id", lower("artists") AS "artists", lower("album_name") AS "album_name", lower("track_name") AS "track_name", "popularity", "duration_ms", "explicit", "danceability", "energy", "key", "loudness", "mode", "speechiness", "acousticness", "instrumentalness", "liveness", "valence", "tempo", "time_signature", lower("track_genre") AS "track_genre" FROM dd),
g AS (
  SELECT track_id,
    array_to_string(list_sort(list_distinct(list(track_genre))), ', ') AS track_genre,
    arg_min("artists", row_no) AS "artists",
    arg_min("album_name", row_no) AS "album_name",
    arg_min("track_name", row_no) AS "track_name",
    arg_min("duration_ms", row_no) AS "duration_ms",
    arg_min("explicit", row_no) AS "explicit",
    arg_min("danceability", row_no) AS "danceability",
    arg_min("energy", row_no) AS "energy",
    arg_min("key", row_no) AS "key",
    arg_min("loudness", row_no) AS "loudness",
    arg_min("mode", row_no) AS "mode",
    arg_min("speechiness", row_no) AS "speechiness",
    arg_min("acousticness", row_no) AS "acousticness",
    arg_min("instrumentalness", row_no) AS "instrumentalness",
    arg_min("liveness", row_no) AS "liveness",
    arg_min("valence", row_no) AS "valence",
    arg_min("tempo", row_no) AS "tempo",
    arg_min("time_signature", row_no) AS "time_signature",
    avg(popularity) AS m
  FROM lc GROUP BY track_id
),
ctr AS (SELECT track_id, track_genre, "artists", "album_name", "track_name", "duration_ms", "explicit", "danceability", "energy", "key", "loudness", "mode", "speechiness", "acousticness", "instrumentalness", "liveness", "valence", "tempo", "time_signature",
  CASE WHEN m >= 0 AND m <= 20 THEN 'very low' WHEN m > 20 AND m <= 40 THEN 'low' WHEN m > 40 AND m <= 60 THEN 'medium' WHEN m > 60 AND m <= 80 THEN 'high' WHEN m > 80 AND m <= 100 THEN 'very high' END AS popularity_category
FROM g WHERE m >= 0 AND m <= 100),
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
caw AS (SELECT year, lower(title) AS title, lower(category) AS category, lower(nominee) AS nominee, lower(artist) AS artist, winner FROM nn),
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
one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY artist_id) AS rn FROM xa WHERE artist_id IS NOT NULL AND name IS NOT NULL) WHERE rn = 1),
low AS (SELECT lower("artist_id") AS "artist_id", lower("name") AS "name", lower("sort_name") AS "sort_name", lower("type") AS "type", lower("country") AS "country", lower("begin_area") AS "begin_area", lower("begin_date") AS "begin_date", lower("end_date") AS "end_date", lower("genres") AS "genres", lower("tags") AS "tags", lower("release_groups") AS "release_groups", "timestamp" FROM one),
ca AS (SELECT CASE WHEN "artist_id" = 'n/a' THEN '' ELSE "artist_id" END AS artist_id, CASE WHEN "name" = 'n/a' THEN '' ELSE "name" END AS name, CASE WHEN "sort_name" = 'n/a' THEN '' ELSE "sort_name" END AS sort_name, CASE WHEN "type" = 'n/a' THEN '' ELSE "type" END AS type,
  CASE WHEN "country" = 'n/a' THEN '' ELSE "country" END AS country, CASE WHEN "begin_area" = 'n/a' THEN '' ELSE "begin_area" END AS begin_area, CASE WHEN regexp_full_match("begin_date", '[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?') AND substr("begin_date", 1, 4) <> '0000' THEN try_cast(CASE length("begin_date") WHEN 4 THEN "begin_date" || '-01-01' WHEN 7 THEN "begin_date" || '-01' ELSE "begin_date" END AS DATE) END AS begin_date, CASE WHEN regexp_full_match("end_date", '[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?') AND substr("end_date", 1, 4) <> '0000' THEN try_cast(CASE length("end_date") WHEN 4 THEN "end_date" || '-01-01' WHEN 7 THEN "end_date" || '-01' ELSE "end_date" END AS DATE) END AS end_date,
  CASE WHEN "genres" = 'n/a' THEN '' ELSE "genres" END AS genres, CASE WHEN "tags" = 'n/a' THEN '' ELSE "tags" END AS tags, CASE WHEN "release_groups" = 'n/a' THEN '' ELSE "release_groups" END AS release_groups, timestamp FROM low),
T AS (SELECT CASE WHEN "track_id" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "track_id" END AS "track_id", CASE WHEN "track_genre" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "track_genre" END AS "track_genre", CASE WHEN "artists" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "artists" END AS "artists", CASE WHEN "album_name" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "album_name" END AS "album_name", CASE WHEN "track_name" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "track_name" END AS "track_name", "duration_ms", "explicit", "danceability", "energy", "key", "loudness", "mode", "speechiness", "acousticness", "instrumentalness", "liveness", "valence", "tempo", "time_signature", CASE WHEN "popularity_category" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "popularity_category" END AS "popularity_category" FROM ctr),
Tn AS (SELECT * REPLACE (regexp_replace(lower(artists), '^[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS artists) FROM T),
A AS (SELECT year, CASE WHEN title IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE title END AS title, CASE WHEN category IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE category END AS category,
  regexp_replace(lower(CASE WHEN nominee IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE nominee END), '^[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS nominee, regexp_replace(lower(CASE WHEN artist IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE artist END), '^[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS artist, winner FROM caw),
R AS (SELECT CASE WHEN "artist_id" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "artist_id" END AS "artist_id", CASE WHEN "sort_name" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "sort_name" END AS "sort_name", CASE WHEN "type" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "type" END AS "type", CASE WHEN "country" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "country" END AS "country", CASE WHEN "begin_area" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "begin_area" END AS "begin_area", "begin_date", "end_date", CASE WHEN "genres" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "genres" END AS "genres", CASE WHEN "tags" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "tags" END AS "tags", CASE WHEN "release_groups" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "release_groups" END AS "release_groups", "timestamp",
  regexp_replace(lower(CASE WHEN name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE name END), '^[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS name FROM ca),
tk AS (SELECT artists AS artist_key, count(*) AS tracks FROM Tn GROUP BY artists),
ak AS (SELECT artist AS k, count(*) AS c FROM A GROUP BY artist),
nk AS (SELECT nominee AS k, count(*) AS c FROM A GROUP BY nominee),
rk AS (SELECT name AS k, count(*) AS c FROM R GROUP BY name),
j AS (
  SELECT tk.tracks, coalesce(ak.c, 0) AS a, coalesce(nk.c, 0) AS n, coalesce(rk.c, 0) AS m
  FROM tk LEFT JOIN ak ON tk.artist_key IS NOT DISTINCT FROM ak.k LEFT JOIN nk ON tk.artist_key IS NOT DISTINCT FROM nk.k
  LEFT JOIN rk ON tk.artist_key IS NOT DISTINCT FROM rk.k
),
s AS (
  SELECT coalesce(sum(tracks), 0)::BIGINT AS tracks,
    coalesce(sum(CASE WHEN a > 0 THEN tracks ELSE 0 END), 0)::BIGINT AS by_artist,
    coalesce(sum(CASE WHEN n > 0 THEN tracks ELSE 0 END), 0)::BIGINT AS by_nominee,
    coalesce(sum(CASE WHEN a > 0 OR n > 0 THEN tracks ELSE 0 END), 0)::BIGINT AS any_award,
    coalesce(sum(CASE WHEN m > 0 THEN tracks ELSE 0 END), 0)::BIGINT AS with_record
  FROM j
)
SELECT tracks, by_artist, by_nominee, any_award, with_record,
  CASE WHEN tracks > 0 THEN by_artist / tracks END AS by_artist_share,
  CASE WHEN tracks > 0 THEN by_nominee / tracks END AS by_nominee_share,
  CASE WHEN tracks > 0 THEN any_award / tracks END AS any_award_share,
  CASE WHEN tracks > 0 THEN with_record / tracks END AS with_record_share
FROM s
