-- Rows and rows beyond the first of each identical set, per raw table (after null tokens and NaN).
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
spt AS (SELECT
    "page_offset",
    "status",
    "fetched_at",
    CASE WHEN "body" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "body" END AS "body"
  FROM search_pages),
adt AS (SELECT
    CASE WHEN "id" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "id" END AS "id",
    "status",
    "fetched_at",
    CASE WHEN "body" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "body" END AS "body"
  FROM artist_details)
SELECT 'tracks' AS table_name, (SELECT count(*) FROM tt) AS total_rows, (SELECT count(*) FROM tt) - (SELECT count(*) FROM (SELECT DISTINCT "track_id", "artists", "album_name", "track_name", "popularity", "duration_ms", "explicit", "danceability", "energy", "key", "loudness", "mode", "speechiness", "acousticness", "instrumentalness", "liveness", "valence", "tempo", "time_signature", "track_genre" FROM tt)) AS duplicate_rows
UNION ALL SELECT 'nominations', (SELECT count(*) FROM nt), (SELECT count(*) FROM nt) - (SELECT count(*) FROM (SELECT DISTINCT * FROM nt))
UNION ALL SELECT 'search_pages', (SELECT count(*) FROM spt), (SELECT count(*) FROM spt) - (SELECT count(*) FROM (SELECT DISTINCT * FROM spt))
UNION ALL SELECT 'artist_details', (SELECT count(*) FROM adt), (SELECT count(*) FROM adt) - (SELECT count(*) FROM (SELECT DISTINCT * FROM adt))
