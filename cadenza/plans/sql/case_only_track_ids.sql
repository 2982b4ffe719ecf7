-- Track ids differing only in letter case.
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
nf AS (SELECT * FROM tt WHERE "row_no" IS NOT NULL AND "track_id" IS NOT NULL AND "artists" IS NOT NULL AND "album_name" IS NOT NULL AND "track_name" IS NOT NULL AND "popularity" IS NOT NULL AND "duration_ms" IS NOT NULL AND "explicit" IS NOT NULL AND "danceability" IS NOT NULL AND "energy" IS NOT NULL AND "key" IS NOT NULL AND "loudness" IS NOT NULL AND "mode" IS NOT NULL AND "speechiness" IS NOT NULL AND "acousticness" IS NOT NULL AND "instrumentalness" IS NOT NULL AND "liveness" IS NOT NULL AND "valence" IS NOT NULL AND "tempo" IS NOT NULL AND "time_signature" IS NOT NULL AND "track_genre" IS NOT NULL)
SELECT lower(track_id) AS track_key, CAST(count(DISTINCT track_id) AS INTEGER) AS spellings, count(*) AS rows
FROM nf GROUP BY lower(track_id) HAVING count(DISTINCT track_id) >= 2
