-- Thirty equal-width bins per numeric track column, left-closed, the last one closed.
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
ln AS (
  SELECT row_no, 'popularity' AS column_name, CAST("popularity" AS DOUBLE) AS value FROM nf
  UNION ALL SELECT row_no, 'duration_ms' AS column_name, CAST("duration_ms" AS DOUBLE) AS value FROM nf
  UNION ALL SELECT row_no, 'danceability' AS column_name, CAST("danceability" AS DOUBLE) AS value FROM nf
  UNION ALL SELECT row_no, 'energy' AS column_name, CAST("energy" AS DOUBLE) AS value FROM nf
  UNION ALL SELECT row_no, 'key' AS column_name, CAST("key" AS DOUBLE) AS value FROM nf
  UNION ALL SELECT row_no, 'loudness' AS column_name, CAST("loudness" AS DOUBLE) AS value FROM nf
  UNION ALL SELECT row_no, 'mode' AS column_name, CAST("mode" AS DOUBLE) AS value FROM nf
  UNION ALL SELECT row_no, 'speechiness' AS column_name, CAST("speechiness" AS DOUBLE) AS value FROM nf
  UNION ALL SELECT row_no, 'acousticness' AS column_name, CAST("acousticness" AS DOUBLE) AS value FROM nf
  UNION ALL SELECT row_no, 'instrumentalness' AS column_name, CAST("instrumentalness" AS DOUBLE) AS value FROM nf
  UNION ALL SELECT row_no, 'liveness' AS column_name, CAST("liveness" AS DOUBLE) AS value FROM nf
  UNION ALL SELECT row_no, 'valence' AS column_name, CAST("valence" AS DOUBLE) AS value FROM nf
  UNION ALL SELECT row_no, 'tempo' AS column_name, CAST("tempo" AS DOUBLE) AS value FROM nf
  UNION ALL SELECT row_no, 'time_signature' AS column_name, CAST("time_signature" AS DOUBLE) AS value FROM nf
),
st AS (
  SELECT column_name, CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
    CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
  FROM ln WHERE value IS NOT NULL GROUP BY column_name
),
sw AS (SELECT *, (hi - lo) / 30 AS w FROM st WHERE lo IS NOT NULL),
b AS (SELECT column_name, CAST(least(floor((value - lo) / w), 29) AS INTEGER) AS bin FROM ln JOIN sw USING (column_name) WHERE value IS NOT NULL),
c AS (SELECT column_name, bin, count(*) AS rows FROM b GROUP BY column_name, bin),
fr AS (SELECT column_name, lo, w, CAST(unnest(range(30)) AS INTEGER) AS bin FROM sw)
SELECT column_name, fr.bin, lo + fr.bin * w AS lower, lo + (fr.bin + 1) * w AS upper, coalesce(c.rows, 0) AS rows
FROM fr LEFT JOIN c USING (column_name, bin)
