-- Pearson correlation of every ordered pair of numeric track columns over pairwise-complete rows.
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
m AS (SELECT
  covar_samp("popularity", "popularity") FILTER (WHERE "popularity" IS NOT NULL AND "popularity" IS NOT NULL) AS cv_0_0,
  stddev_samp("popularity") FILTER (WHERE "popularity" IS NOT NULL AND "popularity" IS NOT NULL) AS sa_0_0,
  stddev_samp("popularity") FILTER (WHERE "popularity" IS NOT NULL AND "popularity" IS NOT NULL) AS sb_0_0,
  covar_samp("popularity", "duration_ms") FILTER (WHERE "popularity" IS NOT NULL AND "duration_ms" IS NOT NULL) AS cv_0_1,
  stddev_samp("popularity") FILTER (WHERE "popularity" IS NOT NULL AND "duration_ms" IS NOT NULL) AS sa_0_1,
  stddev_samp("duration_ms") FILTER (WHERE "popularity" IS NOT NULL AND "duration_ms" IS NOT NULL) AS sb_0_1,
  covar_samp("popularity", "danceability") FILTER (WHERE "popularity" IS NOT NULL AND "danceability" IS NOT NULL) AS cv_0_2,
  stddev_samp("popularity") FILTER (WHERE "popularity" IS NOT NULL AND "danceability" IS NOT NULL) AS sa_0_2,
  stddev_samp("danceability") FILTER (WHERE "popularity" IS NOT NULL AND "danceability" IS NOT NULL) AS sb_0_2,
  covar_samp("popularity", "energy") FILTER (WHERE "popularity" IS NOT NULL AND "energy" IS NOT NULL) AS cv_0_3,
  stddev_samp("popularity") FILTER (WHERE "popularity" IS NOT NULL AND "energy" IS NOT NULL) AS sa_0_3,
  stddev_samp("energy") FILTER (WHERE "popularity" IS NOT NULL AND "energy" IS NOT NULL) AS sb_0_3,
  covar_samp("popularity", "key") FILTER (WHERE "popularity" IS NOT NULL AND "key" IS NOT NULL) AS cv_0_4,
  stddev_samp("popularity") FILTER (WHERE "popularity" IS NOT NULL AND "key" IS NOT NULL) AS sa_0_4,
  stddev_samp("key") FILTER (WHERE "popularity" IS NOT NULL AND "key" IS NOT NULL) AS sb_0_4,
  covar_samp("popularity", "loudness") FILTER (WHERE "popularity" IS NOT NULL AND "loudness" IS NOT NULL) AS cv_0_5,
  stddev_samp("popularity") FILTER (WHERE "popularity" IS NOT NULL AND "loudness" IS NOT NULL) AS sa_0_5,
  stddev_samp("loudness") FILTER (WHERE "popularity" IS NOT NULL AND "loudness" IS NOT NULL) AS sb_0_5,
  covar_samp("popularity", "mode") FILTER (WHERE "popularity" IS NOT NULL AND "mode" IS NOT NULL) AS cv_0_6,
  stddev_samp("popularity") FILTER (WHERE "popularity" IS NOT NULL AND "mode" IS NOT NULL) AS sa_0_6,
  stddev_samp("mode") FILTER (WHERE "popularity" IS NOT NULL AND "mode" IS NOT NULL) AS sb_0_6,
  covar_samp("popularity", "speechiness") FILTER (WHERE "popularity" IS NOT NULL AND "speechiness" IS NOT NULL) AS cv_0_7,
  stddev_samp("popularity") FILTER (WHERE "popularity" IS NOT NULL AND "speechiness" IS NOT NULL) AS sa_0_7,
  stddev_samp("speechiness") FILTER (WHERE "popularity" IS NOT NULL AND "speechiness" IS NOT NULL) AS sb_0_7,
  covar_samp("popularity", "acousticness") FILTER (WHERE "popularity" IS NOT NULL AND "acousticness" IS NOT NULL) AS cv_0_8,
  stddev_samp("popularity") FILTER (WHERE "popularity" IS NOT NULL AND "acousticness" IS NOT NULL) AS sa_0_8,
  stddev_samp("acousticness") FILTER (WHERE "popularity" IS NOT NULL AND "acousticness" IS NOT NULL) AS sb_0_8,
  covar_samp("popularity", "instrumentalness") FILTER (WHERE "popularity" IS NOT NULL AND "instrumentalness" IS NOT NULL) AS cv_0_9,
  stddev_samp("popularity") FILTER (WHERE "popularity" IS NOT NULL AND "instrumentalness" IS NOT NULL) AS sa_0_9,
  stddev_samp("instrumentalness") FILTER (WHERE "popularity" IS NOT NULL AND "instrumentalness" IS NOT NULL) AS sb_0_9,
  covar_samp("popularity", "liveness") FILTER (WHERE "popularity" IS NOT NULL AND "liveness" IS NOT NULL) AS cv_0_10,
  stddev_samp("popularity") FILTER (WHERE "popularity" IS NOT NULL AND "liveness" IS NOT NULL) AS sa_0_10,
  stddev_samp("liveness") FILTER (WHERE "popularity" IS NOT NULL AND "liveness" IS NOT NULL) AS sb_0_10,
  covar_samp("popularity", "valence") FILTER (WHERE "popularity" IS NOT NULL AND "valence" IS NOT NULL) AS cv_0_11,
  stddev_samp("popularity") FILTER (WHERE "popularity" IS NOT NULL AND "valence" IS NOT NULL) AS sa_0_11,
  stddev_samp("valence") FILTER (WHERE "popularity" IS NOT NULL AND "valence" IS NOT NULL) AS sb_0_11,
  covar_samp("popularity", "tempo") FILTER (WHERE "popularity" IS NOT NULL AND "tempo" IS NOT NULL) AS cv_0_12,
  stddev_samp("popularity") FILTER (WHERE "popularity" IS NOT NULL AND "tempo" IS NOT NULL) AS sa_0_12,
  stddev_samp("tempo") FILTER (WHERE "popularity" IS NOT NULL AND "tempo" IS NOT NULL) AS sb_0_12,
  covar_samp("popularity", "time_signature") FILTER (WHERE "popularity" IS NOT NULL AND "time_signature" IS NOT NULL) AS cv_0_13,
  stddev_samp("popularity") FILTER (WHERE "popularity" IS NOT NULL AND "time_signature" IS NOT NULL) AS sa_0_13,
  stddev_samp("time_signature") FILTER (WHERE "popularity" IS NOT NULL AND "time_signature" IS NOT NULL) AS sb_0_13,
  covar_samp("duration_ms", "duration_ms") FILTER (WHERE "duration_ms" IS NOT NULL AND "duration_ms" IS NOT NULL) AS cv_1_1,
  stddev_samp("duration_ms") FILTER (WHERE "duration_ms" IS NOT NULL AND "duration_ms" IS NOT NULL) AS sa_1_1,
  stddev_samp("duration_ms") FILTER (WHERE "duration_ms" IS NOT NULL AND "duration_ms" IS NOT NULL) AS sb_1_1,
  covar_samp("duration_ms", "danceability") FILTER (WHERE "duration_ms" IS NOT NULL AND "danceability" IS NOT NULL) AS cv_1_2,
  stddev_samp("duration_ms") FILTER (WHERE "duration_ms" IS NOT NULL AND "danceability" IS NOT NULL) AS sa_1_2,
  stddev_samp("danceability") FILTER (WHERE "duration_ms" IS NOT NULL AND "danceability" IS NOT NULL) AS sb_1_2,
  covar_samp("duration_ms", "energy") FILTER (WHERE "duration_ms" IS NOT NULL AND "energy" IS NOT NULL) AS cv_1_3,
  stddev_samp("duration_ms") FILTER (WHERE "duration_ms" IS NOT NULL AND "energy" IS NOT NULL) AS sa_1_3,
  stddev_samp("energy") FILTER (WHERE "duration_ms" IS NOT NULL AND "energy" IS NOT NULL) AS sb_1_3,
  covar_samp("duration_ms", "key") FILTER (WHERE "duration_ms" IS NOT NULL AND "key" IS NOT NULL) AS cv_1_4,
  stddev_samp("duration_ms") FILTER (WHERE "duration_ms" IS NOT NULL AND "key" IS NOT NULL) AS sa_1_4,
  stddev_samp("key") FILTER (WHERE "duration_ms" IS NOT NULL AND "key" IS NOT NULL) AS sb_1_4,
  covar_samp("duration_ms", "loudness") FILTER (WHERE "duration_ms" IS NOT NULL AND "loudness" IS NOT NULL) AS cv_1_5,
  stddev_samp("duration_ms") FILTER (WHERE "duration_ms" IS NOT NULL AND "loudness" IS NOT NULL) AS sa_1_5,
  stddev_samp("loudness") FILTER (WHERE "duration_ms" IS NOT NULL AND "loudness" IS NOT NULL) AS sb_1_5,
  covar_samp("duration_ms", "mode") FILTER (WHERE "duration_ms" IS NOT NULL AND "mode" IS NOT NULL) AS cv_1_6,
  stddev_samp("duration_ms") FILTER (WHERE "duration_ms" IS NOT NULL AND "mode" IS NOT NULL) AS sa_1_6,
  stddev_samp("mode") FILTER (WHERE "duration_ms" IS NOT NULL AND "mode" IS NOT NULL) AS sb_1_6,
  covar_samp("duration_ms", "speechiness") FILTER (WHERE "duration_ms" IS NOT NULL AND "speechiness" IS NOT NULL) AS cv_1_7,
  stddev_samp("duration_ms") FILTER (WHERE "duration_ms" IS NOT NULL AND "speechiness" IS NOT NULL) AS sa_1_7,
  stddev_samp("speechiness") FILTER (WHERE "duration_ms" IS NOT NULL AND "speechiness" IS NOT NULL) AS sb_1_7,
  covar_samp("duration_ms", "acousticness") FILTER (WHERE "duration_ms" IS NOT NULL AND "acousticness" IS NOT NULL) AS cv_1_8,
  stddev_samp("duration_ms") FILTER (WHERE "duration_ms" IS NOT NULL AND "acousticness" IS NOT NULL) AS sa_1_8,
  stddev_samp("acousticness") FILTER (WHERE "duration_ms" IS NOT NULL AND "acousticness" IS NOT NULL) AS sb_1_8,
  covar_samp("duration_ms", "instrumentalness") FILTER (WHERE "duration_ms" IS NOT NULL AND "instrumentalness" IS NOT NULL) AS cv_1_9,
  stddev_samp("duration_ms") FILTER (WHERE "duration_ms" IS NOT NULL AND "instrumentalness" IS NOT NULL) AS sa_1_9,
  stddev_samp("instrumentalness") FILTER (WHERE "duration_ms" IS NOT NULL AND "instrumentalness" IS NOT NULL) AS sb_1_9,
  covar_samp("duration_ms", "liveness") FILTER (WHERE "duration_ms" IS NOT NULL AND "liveness" IS NOT NULL) AS cv_1_10,
  stddev_samp("duration_ms") FILTER (WHERE "duration_ms" IS NOT NULL AND "liveness" IS NOT NULL) AS sa_1_10,
  stddev_samp("liveness") FILTER (WHERE "duration_ms" IS NOT NULL AND "liveness" IS NOT NULL) AS sb_1_10,
  covar_samp("duration_ms", "valence") FILTER (WHERE "duration_ms" IS NOT NULL AND "valence" IS NOT NULL) AS cv_1_11,
  stddev_samp("duration_ms") FILTER (WHERE "duration_ms" IS NOT NULL AND "valence" IS NOT NULL) AS sa_1_11,
  stddev_samp("valence") FILTER (WHERE "duration_ms" IS NOT NULL AND "valence" IS NOT NULL) AS sb_1_11,
  covar_samp("duration_ms", "tempo") FILTER (WHERE "duration_ms" IS NOT NULL AND "tempo" IS NOT NULL) AS cv_1_12,
  stddev_samp("duration_ms") FILTER (WHERE "duration_ms" IS NOT NULL AND "tempo" IS NOT NULL) AS sa_1_12,
  stddev_samp("tempo") FILTER (WHERE "duration_ms" IS NOT NULL AND "tempo" IS NOT NULL) AS sb_1_12,
  covar_samp("duration_ms", "time_signature") FILTER (WHERE "duration_ms" IS NOT NULL AND "time_signature" IS NOT NULL) AS cv_1_13,
  stddev_samp("duration_ms") FILTER (WHERE "duration_ms" IS NOT NULL AND "time_signature" IS NOT NULL) AS sa_1_13,
  stddev_samp("time_signature") FILTER (WHERE "duration_ms" IS NOT NULL AND "time_signature" IS NOT NULL) AS sb_1_13,
  covar_samp("danceability", "danceability") FILTER (WHERE "danceability" IS NOT NULL AND "danceability" IS NOT NULL) AS cv_2_2,
  stddev_samp("danceability") FILTER (WHERE "danceability" IS NOT NULL AND "danceability" IS NOT NULL) AS sa_2_2,
  stddev_samp("danceability") FILTER (WHERE "danceability" IS NOT NULL AND "danceability" IS NOT NULL) AS sb_2_2,
  covar_samp("danceability", "energy") FILTER (WHERE "danceability" IS NOT NULL AND "energy" IS NOT NULL) AS cv_2_3,
  stddev_samp("danceability") FILTER (WHERE "danceability" IS NOT NULL AND "energy" IS NOT NULL) AS sa_2_3,
  stddev_samp("energy") FILTER (WHERE "danceability" IS NOT NULL AND "energy" IS NOT NULL) AS sb_2_3,
  covar_samp("danceability", "key") FILTER (WHERE "danceability" IS NOT NULL AND "key" IS NOT NULL) AS cv_2_4,
  stddev_samp("danceability") FILTER (WHERE "danceability" IS NOT NULL AND "key" IS NOT NULL) AS sa_2_4,
  stddev_samp("key") FILTER (WHERE "danceability" IS NOT NULL AND "key" IS NOT NULL) AS sb_2_4,
  covar_samp("danceability", "loudness") FILTER (WHERE "danceability" IS NOT NULL AND "loudness" IS NOT NULL) AS cv_2_5,
  stddev_samp("danceability") FILTER (WHERE "danceability" IS NOT NULL AND "loudness" IS NOT NULL) AS sa_2_5,
  stddev_samp("loudness") FILTER (WHERE "danceability" IS NOT NULL AND "loudness" IS NOT NULL) AS sb_2_5,
  covar_samp("danceability", "mode") FILTER (WHERE "danceability" IS NOT NULL AND "mode" IS NOT NULL) AS cv_2_6,
  stddev_samp("danceability") FILTER (WHERE "danceability" IS NOT NULL AND "mode" IS NOT NULL) AS sa_2_6,
  stddev_samp("mode") FILTER (WHERE "danceability" IS NOT NULL AND "mode" IS NOT NULL) AS sb_2_6,
  covar_samp("danceability", "speechiness") FILTER (WHERE "danceability" IS NOT NULL AND "speechiness" IS NOT NULL) AS cv_2_7,
  stddev_samp("danceability") FILTER (WHERE "danceability" IS NOT NULL AND "speechiness" IS NOT NULL) AS sa_2_7,
  stddev_samp("speechiness") FILTER (WHERE "danceability" IS NOT NULL AND "speechiness" IS NOT NULL) AS sb_2_7,
  covar_samp("danceability", "acousticness") FILTER (WHERE "danceability" IS NOT NULL AND "acousticness" IS NOT NULL) AS cv_2_8,
  stddev_samp("danceability") FILTER (WHERE "danceability" IS NOT NULL AND "acousticness" IS NOT NULL) AS sa_2_8,
  stddev_samp("acousticness") FILTER (WHERE "danceability" IS NOT NULL AND "acousticness" IS NOT NULL) AS sb_2_8,
  covar_samp("danceability", "instrumentalness") FILTER (WHERE "danceability" IS NOT NULL AND "instrumentalness" IS NOT NULL) AS cv_2_9,
  stddev_samp("danceability") FILTER (WHERE "danceability" IS NOT NULL AND "instrumentalness" IS NOT NULL) AS sa_2_9,
  stddev_samp("instrumentalness") FILTER (WHERE "danceability" IS NOT NULL AND "instrumentalness" IS NOT NULL) AS sb_2_9,
  covar_samp("danceability", "liveness") FILTER (WHERE "danceability" IS NOT NULL AND "liveness" IS NOT NULL) AS cv_2_10,
  stddev_samp("danceability") FILTER (WHERE "danceability" IS NOT NULL AND "liveness" IS NOT NULL) AS sa_2_10,
  stddev_samp("liveness") FILTER (WHERE "danceability" IS NOT NULL AND "liveness" IS NOT NULL) AS sb_2_10,
  covar_samp("danceability", "valence") FILTER (WHERE "danceability" IS NOT NULL AND "valence" IS NOT NULL) AS cv_2_11,
  stddev_samp("danceability") FILTER (WHERE "danceability" IS NOT NULL AND "valence" IS NOT NULL) AS sa_2_11,
  stddev_samp("valence") FILTER (WHERE "danceability" IS NOT NULL AND "valence" IS NOT NULL) AS sb_2_11,
  covar_samp("danceability", "tempo") FILTER (WHERE "danceability" IS NOT NULL AND "tempo" IS NOT NULL) AS cv_2_12,
  stddev_samp("danceability") FILTER (WHERE "danceability" IS NOT NULL AND "tempo" IS NOT NULL) AS sa_2_12,
  stddev_samp("tempo") FILTER (WHERE "danceability" IS NOT NULL AND "tempo" IS NOT NULL) AS sb_2_12,
  covar_samp("danceability", "time_signature") FILTER (WHERE "danceability" IS NOT NULL AND "time_signature" IS NOT NULL) AS cv_2_13,
  stddev_samp("danceability") FILTER (WHERE "danceability" IS NOT NULL AND "time_signature" IS NOT NULL) AS sa_2_13,
  stddev_samp("time_signature") FILTER (WHERE "danceability" IS NOT NULL AND "time_signature" IS NOT NULL) AS sb_2_13,
  covar_samp("energy", "energy") FILTER (WHERE "energy" IS NOT NULL AND "energy" IS NOT NULL) AS cv_3_3,
  stddev_samp("energy") FILTER (WHERE "energy" IS NOT NULL AND "energy" IS NOT NULL) AS sa_3_3,
  stddev_samp("energy") FILTER (WHERE "energy" IS NOT NULL AND "energy" IS NOT NULL) AS sb_3_3,
  covar_samp("energy", "key") FILTER (WHERE "energy" IS NOT NULL AND "key" IS NOT NULL) AS cv_3_4,
  stddev_samp("energy") FILTER (WHERE "energy" IS NOT NULL AND "key" IS NOT NULL) AS sa_3_4,
  stddev_samp("key") FILTER (WHERE "energy" IS NOT NULL AND "key" IS NOT NULL) AS sb_3_4,
  covar_samp("energy", "loudness") FILTER (WHERE "energy" IS NOT NULL AND "loudness" IS NOT NULL) AS cv_3_5,
  stddev_samp("energy") FILTER (WHERE "energy" IS NOT NULL AND "loudness" IS NOT NULL) AS sa_3_5,
  stddev_samp("loudness") FILTER (WHERE "energy" IS NOT NULL AND "loudness" IS NOT NULL) AS sb_3_5,
  covar_samp("energy", "mode") FILTER (WHERE "energy" IS NOT NULL AND "mode" IS NOT NULL) AS cv_3_6,
  stddev_samp("energy") FILTER (WHERE "energy" IS NOT NULL AND "mode" IS NOT NULL) AS sa_3_6,
  stddev_samp("mode") FILTER (WHERE "energy" IS NOT NULL AND "mode" IS NOT NULL) AS sb_3_6,
  covar_samp("energy", "speechiness") FILTER (WHERE "energy" IS NOT NULL AND "speechiness" IS NOT NULL) AS cv_3_7,
  stddev_samp("energy") FILTER (WHERE "energy" IS NOT NULL AND "speechiness" IS NOT NULL) AS sa_3_7,
  stddev_samp("speechiness") FILTER (WHERE "energy" IS NOT NULL AND "speechiness" IS NOT NULL) AS sb_3_7,
  covar_samp("energy", "acousticness") FILTER (WHERE "energy" IS NOT NULL AND "acousticness" IS NOT NULL) AS cv_3_8,
  stddev_samp("energy") FILTER (WHERE "energy" IS NOT NULL AND "acousticness" IS NOT NULL) AS sa_3_8,
  stddev_samp("acousticness") FILTER (WHERE "energy" IS NOT NULL AND "acousticness" IS NOT NULL) AS sb_3_8,
  covar_samp("energy", "instrumentalness") FILTER (WHERE "energy" IS NOT NULL AND "instrumentalness" IS NOT NULL) AS cv_3_9,
  stddev_samp("energy") FILTER (WHERE "energy" IS NOT NULL AND "instrumentalness" IS NOT NULL) AS sa_3_9,
  stddev_samp("instrumentalness") FILTER (WHERE "energy" IS NOT NULL AND "instrumentalness" IS NOT NULL) AS sb_3_9,
  covar_samp("energy", "liveness") FILTER (WHERE "energy" IS NOT NULL AND "liveness" IS NOT NULL) AS cv_3_10,
  stddev_samp("energy") FILTER (WHERE "energy" IS NOT NULL AND "liveness" IS NOT NULL) AS sa_3_10,
  stddev_samp("liveness") FILTER (WHERE "energy" IS NOT NULL AND "liveness" IS NOT NULL) AS sb_3_10,
  covar_samp("energy", "valence") FILTER (WHERE "energy" IS NOT NULL AND "valence" IS NOT NULL) AS cv_3_11,
  stddev_samp("energy") FILTER (WHERE "energy" IS NOT NULL AND "valence" IS NOT NULL) AS sa_3_11,
  stddev_samp("valence") FILTER (WHERE "energy" IS NOT NULL AND "valence" IS NOT NULL) AS sb_3_11,
  covar_samp("energy", "tempo") FILTER (WHERE "energy" IS NOT NULL AND "tempo" IS NOT NULL) AS cv_3_12,
  stddev_samp("energy") FILTER (WHERE "energy" IS NOT NULL AND "tempo" IS NOT NULL) AS sa_3_12,
  stddev_samp("tempo") FILTER (WHERE "energy" IS NOT NULL AND "tempo" IS NOT NULL) AS sb_3_12,
  covar_samp("energy", "time_signature") FILTER (WHERE "energy" IS NOT NULL AND "time_signature" IS NOT NULL) AS cv_3_13,
  stddev_samp("energy") FILTER (WHERE "energy" IS NOT NULL AND "time_signature" IS NOT NULL) AS sa_3_13,
  stddev_samp("time_signature") FILTER (WHERE "energy" IS NOT NULL AND "time_signature" IS NOT NULL) AS sb_3_13,
  covar_samp("key", "key") FILTER (WHERE "key" IS NOT NULL AND "key" IS NOT NULL) AS cv_4_4,
  stddev_samp("key") FILTER (WHERE "key" IS NOT NULL AND "key" IS NOT NULL) AS sa_4_4,
  stddev_samp("key") FILTER (WHERE "key" IS NOT NULL AND "key" IS NOT NULL) AS sb_4_4,
  covar_samp("key", "loudness") FILTER (WHERE "key" IS NOT NULL AND "loudness" IS NOT NULL) AS cv_4_5,
  stddev_samp("key") FILTER (WHERE "key" IS NOT NULL AND "loudness" IS NOT NULL) AS sa_4_5,
  stddev_samp("loudness") FILTER (WHERE "key" IS NOT NULL AND "loudness" IS NOT NULL) AS sb_4_5,
  covar_samp("key", "mode") FILTER (WHERE "key" IS NOT NULL AND "mode" IS NOT NULL) AS cv_4_6,
  stddev_samp("key") FILTER (WHERE "key" IS NOT NULL AND "mode" IS NOT NULL) AS sa_4_6,
  stddev_samp("mode") FILTER (WHERE "key" IS NOT NULL AND "mode" IS NOT NULL) AS sb_4_6,
  covar_samp("key", "speechiness") FILTER (WHERE "key" IS NOT NULL AND "speechiness" IS NOT NULL) AS cv_4_7,
  stddev_samp("key") FILTER (WHERE "key" IS NOT NULL AND "speechiness" IS NOT NULL) AS sa_4_7,
  stddev_samp("speechiness") FILTER (WHERE "key" IS NOT NULL AND "speechiness" IS NOT NULL) AS sb_4_7,
  covar_samp("key", "acousticness") FILTER (WHERE "key" IS NOT NULL AND "acousticness" IS NOT NULL) AS cv_4_8,
  stddev_samp("key") FILTER (WHERE "key" IS NOT NULL AND "acousticness" IS NOT NULL) AS sa_4_8,
  stddev_samp("acousticness") FILTER (WHERE "key" IS NOT NULL AND "acousticness" IS NOT NULL) AS sb_4_8,
  covar_samp("key", "instrumentalness") FILTER (WHERE "key" IS NOT NULL AND "instrumentalness" IS NOT NULL) AS cv_4_9,
  stddev_samp("key") FILTER (WHERE "key" IS NOT NULL AND "instrumentalness" IS NOT NULL) AS sa_4_9,
  stddev_samp("instrumentalness") FILTER (WHERE "key" IS NOT NULL AND "instrumentalness" IS NOT NULL) AS sb_4_9,
  covar_samp("key", "liveness") FILTER (WHERE "key" IS NOT NULL AND "liveness" IS NOT NULL) AS cv_4_10,
  stddev_samp("key") FILTER (WHERE "key" IS NOT NULL AND "liveness" IS NOT NULL) AS sa_4_10,
  stddev_samp("liveness") FILTER (WHERE "key" IS NOT NULL AND "liveness" IS NOT NULL) AS sb_4_10,
  covar_samp("key", "valence") FILTER (WHERE "key" IS NOT NULL AND "valence" IS NOT NULL) AS cv_4_11,
  stddev_samp("key") FILTER (WHERE "key" IS NOT NULL AND "valence" IS NOT NULL) AS sa_4_11,
  stddev_samp("valence") FILTER (WHERE "key" IS NOT NULL AND "valence" IS NOT NULL) AS sb_4_11,
  covar_samp("key", "tempo") FILTER (WHERE "key" IS NOT NULL AND "tempo" IS NOT NULL) AS cv_4_12,
  stddev_samp("key") FILTER (WHERE "key" IS NOT NULL AND "tempo" IS NOT NULL) AS sa_4_12,
  stddev_samp("tempo") FILTER (WHERE "key" IS NOT NULL AND "tempo" IS NOT NULL) AS sb_4_12,
  covar_samp("key", "time_signature") FILTER (WHERE "key" IS NOT NULL AND "time_signature" IS NOT NULL) AS cv_4_13,
  stddev_samp("key") FILTER (WHERE "key" IS NOT NULL AND "time_signature" IS NOT NULL) AS sa_4_13,
  stddev_samp("time_signature") FILTER (WHERE "key" IS NOT NULL AND "time_signature" IS NOT NULL) AS sb_4_13,
  covar_samp("loudness", "loudness") FILTER (WHERE "loudness" IS NOT NULL AND "loudness" IS NOT NULL) AS cv_5_5,
  stddev_samp("loudness") FILTER (WHERE "loudness" IS NOT NULL AND "loudness" IS NOT NULL) AS sa_5_5,
  stddev_samp("loudness") FILTER (WHERE "loudness" IS NOT NULL AND "loudness" IS NOT NULL) AS sb_5_5,
  covar_samp("loudness", "mode") FILTER (WHERE "loudness" IS NOT NULL AND "mode" IS NOT NULL) AS cv_5_6,
  stddev_samp("loudness") FILTER (WHERE "loudness" IS NOT NULL AND "mode" IS NOT NULL) AS sa_5_6,
  stddev_samp("mode") FILTER (WHERE "loudness" IS NOT NULL AND "mode" IS NOT NULL) AS sb_5_6,
  covar_samp("loudness", "speechiness") FILTER (WHERE "loudness" IS NOT NULL AND "speechiness" IS NOT NULL) AS cv_5_7,
  stddev_samp("loudness") FILTER (WHERE "loudness" IS NOT NULL AND "speechiness" IS NOT NULL) AS sa_5_7,
  stddev_samp("speechiness") FILTER (WHERE "loudness" IS NOT NULL AND "speechiness" IS NOT NULL) AS sb_5_7,
  covar_samp("loudness", "acousticness") FILTER (WHERE "loudness" IS NOT NULL AND "acousticness" IS NOT NULL) AS cv_5_8,
  stddev_samp("loudness") FILTER (WHERE "loudness" IS NOT NULL AND "acousticness" IS NOT NULL) AS sa_5_8,
  stddev_samp("acousticness") FILTER (WHERE "loudness" IS NOT NULL AND "acousticness" IS NOT NULL) AS sb_5_8,
  covar_samp("loudness", "instrumentalness") FILTER (WHERE "loudness" IS NOT NULL AND "instrumentalness" IS NOT NULL) AS cv_5_9,
  stddev_samp("loudness") FILTER (WHERE "loudness" IS NOT NULL AND "instrumentalness" IS NOT NULL) AS sa_5_9,
  stddev_samp("instrumentalness") FILTER (WHERE "loudness" IS NOT NULL AND "instrumentalness" IS NOT NULL) AS sb_5_9,
  covar_samp("loudness", "liveness") FILTER (WHERE "loudness" IS NOT NULL AND "liveness" IS NOT NULL) AS cv_5_10,
  stddev_samp("loudness") FILTER (WHERE "loudness" IS NOT NULL AND "liveness" IS NOT NULL) AS sa_5_10,
  stddev_samp("liveness") FILTER (WHERE "loudness" IS NOT NULL AND "liveness" IS NOT NULL) AS sb_5_10,
  covar_samp("loudness", "valence") FILTER (WHERE "loudness" IS NOT NULL AND "valence" IS NOT NULL) AS cv_5_11,
  stddev_samp("loudness") FILTER (WHERE "loudness" IS NOT NULL AND "valence" IS NOT NULL) AS sa_5_11,
  stddev_samp("valence") FILTER (WHERE "loudness" IS NOT NULL AND "valence" IS NOT NULL) AS sb_5_11,
  covar_samp("loudness", "tempo") FILTER (WHERE "loudness" IS NOT NULL AND "tempo" IS NOT NULL) AS cv_5_12,
  stddev_samp("loudness") FILTER (WHERE "loudness" IS NOT NULL AND "tempo" IS NOT NULL) AS sa_5_12,
  stddev_samp("tempo") FILTER (WHERE "loudness" IS NOT NULL AND "tempo" IS NOT NULL) AS sb_5_12,
  covar_samp("loudness", "time_signature") FILTER (WHERE "loudness" IS NOT NULL AND "time_signature" IS NOT NULL) AS cv_5_13,
  stddev_samp("loudness") FILTER (WHERE "loudness" IS NOT NULL AND "time_signature" IS NOT NULL) AS sa_5_13,
  stddev_samp("time_signature") FILTER (WHERE "loudness" IS NOT NULL AND "time_signature" IS NOT NULL) AS sb_5_13,
  covar_samp("mode", "mode") FILTER (WHERE "mode" IS NOT NULL AND "mode" IS NOT NULL) AS cv_6_6,
  stddev_samp("mode") FILTER (WHERE "mode" IS NOT NULL AND "mode" IS NOT NULL) AS sa_6_6,
  stddev_samp("mode") FILTER (WHERE "mode" IS NOT NULL AND "mode" IS NOT NULL) AS sb_6_6,
  covar_samp("mode", "speechiness") FILTER (WHERE "mode" IS NOT NULL AND "speechiness" IS NOT NULL) AS cv_6_7,
  stddev_samp("mode") FILTER (WHERE "mode" IS NOT NULL AND "speechiness" IS NOT NULL) AS sa_6_7,
  stddev_samp("speechiness") FILTER (WHERE "mode" IS NOT NULL AND "speechiness" IS NOT NULL) AS sb_6_7,
  covar_samp("mode", "acousticness") FILTER (WHERE "mode" IS NOT NULL AND "acousticness" IS NOT NULL) AS cv_6_8,
  stddev_samp("mode") FILTER (WHERE "mode" IS NOT NULL AND "acousticness" IS NOT NULL) AS sa_6_8,
  stddev_samp("acousticness") FILTER (WHERE "mode" IS NOT NULL AND "acousticness" IS NOT NULL) AS sb_6_8,
  covar_samp("mode", "instrumentalness") FILTER (WHERE "mode" IS NOT NULL AND "instrumentalness" IS NOT NULL) AS cv_6_9,
  stddev_samp("mode") FILTER (WHERE "mode" IS NOT NULL AND "instrumentalness" IS NOT NULL) AS sa_6_9,
  stddev_samp("instrumentalness") FILTER (WHERE "mode" IS NOT NULL AND "instrumentalness" IS NOT NULL) AS sb_6_9,
  covar_samp("mode", "liveness") FILTER (WHERE "mode" IS NOT NULL AND "liveness" IS NOT NULL) AS cv_6_10,
  stddev_samp("mode") FILTER (WHERE "mode" IS NOT NULL AND "liveness" IS NOT NULL) AS sa_6_10,
  stddev_samp("liveness") FILTER (WHERE "mode" IS NOT NULL AND "liveness" IS NOT NULL) AS sb_6_10,
  covar_samp("mode", "valence") FILTER (WHERE "mode" IS NOT NULL AND "valence" IS NOT NULL) AS cv_6_11,
  stddev_samp("mode") FILTER (WHERE "mode" IS NOT NULL AND "valence" IS NOT NULL) AS sa_6_11,
  stddev_samp("valence") FILTER (WHERE "mode" IS NOT NULL AND "valence" IS NOT NULL) AS sb_6_11,
  covar_samp("mode", "tempo") FILTER (WHERE "mode" IS NOT NULL AND "tempo" IS NOT NULL) AS cv_6_12,
  stddev_samp("mode") FILTER (WHERE "mode" IS NOT NULL AND "tempo" IS NOT NULL) AS sa_6_12,
  stddev_samp("tempo") FILTER (WHERE "mode" IS NOT NULL AND "tempo" IS NOT NULL) AS sb_6_12,
  covar_samp("mode", "time_signature") FILTER (WHERE "mode" IS NOT NULL AND "time_signature" IS NOT NULL) AS cv_6_13,
  stddev_samp("mode") FILTER (WHERE "mode" IS NOT NULL AND "time_signature" IS NOT NULL) AS sa_6_13,
  stddev_samp("time_signature") FILTER (WHERE "mode" IS NOT NULL AND "time_signature" IS NOT NULL) AS sb_6_13,
  covar_samp("speechiness", "speechiness") FILTER (WHERE "speechiness" IS NOT NULL AND "speechiness" IS NOT NULL) AS cv_7_7,
  stddev_samp("speechiness") FILTER (WHERE "speechiness" IS NOT NULL AND "speechiness" IS NOT NULL) AS sa_7_7,
  stddev_samp("speechiness") FILTER (WHERE "speechiness" IS NOT NULL AND "speechiness" IS NOT NULL) AS sb_7_7,
  covar_samp("speechiness", "acousticness") FILTER (WHERE "speechiness" IS NOT NULL AND "acousticness" IS NOT NULL) AS cv_7_8,
  stddev_samp("speechiness") FILTER (WHERE "speechiness" IS NOT NULL AND "acousticness" IS NOT NULL) AS sa_7_8,
  stddev_samp("acousticness") FILTER (WHERE "speechiness" IS NOT NULL AND "acousticness" IS NOT NULL) AS sb_7_8,
  covar_samp("speechiness", "instrumentalness") FILTER (WHERE "speechiness" IS NOT NULL AND "instrumentalness" IS NOT NULL) AS cv_7_9,
  stddev_samp("speechiness") FILTER (WHERE "speechiness" IS NOT NULL AND "instrumentalness" IS NOT NULL) AS sa_7_9,
  stddev_samp("instrumentalness") FILTER (WHERE "speechiness" IS NOT NULL AND "instrumentalness" IS NOT NULL) AS sb_7_9,
  covar_samp("speechiness", "liveness") FILTER (WHERE "speechiness" IS NOT NULL AND "liveness" IS NOT NULL) AS cv_7_10,
  stddev_samp("speechiness") FILTER (WHERE "speechiness" IS NOT NULL AND "liveness" IS NOT NULL) AS sa_7_10,
  stddev_samp("liveness") FILTER (WHERE "speechiness" IS NOT NULL AND "liveness" IS NOT NULL) AS sb_7_10,
  covar_samp("speechiness", "valence") FILTER (WHERE "speechiness" IS NOT NULL AND "valence" IS NOT NULL) AS cv_7_11,
  stddev_samp("speechiness") FILTER (WHERE "speechiness" IS NOT NULL AND "valence" IS NOT NULL) AS sa_7_11,
  stddev_samp("valence") FILTER (WHERE "speechiness" IS NOT NULL AND "valence" IS NOT NULL) AS sb_7_11,
  covar_samp("speechiness", "tempo") FILTER (WHERE "speechiness" IS NOT NULL AND "tempo" IS NOT NULL) AS cv_7_12,
  stddev_samp("speechiness") FILTER (WHERE "speechiness" IS NOT NULL AND "tempo" IS NOT NULL) AS sa_7_12,
  stddev_samp("tempo") FILTER (WHERE "speechiness" IS NOT NULL AND "tempo" IS NOT NULL) AS sb_7_12,
  covar_samp("speechiness", "time_signature") FILTER (WHERE "speechiness" IS NOT NULL AND "time_signature" IS NOT NULL) AS cv_7_13,
  stddev_samp("speechiness") FILTER (WHERE "speechiness" IS NOT NULL AND "time_signature" IS NOT NULL) AS sa_7_13,
  stddev_samp("time_signature") FILTER (WHERE "speechiness" IS NOT NULL AND "time_signature" IS NOT NULL) AS sb_7_13,
  covar_samp("acousticness", "acousticness") FILTER (WHERE "acousticness" IS NOT NULL AND "acousticness" IS NOT NULL) AS cv_8_8,
  stddev_samp("acousticness") FILTER (WHERE "acousticness" IS NOT NULL AND "acousticness" IS NOT NULL) AS sa_8_8,
  stddev_samp("acousticness") FILTER (WHERE "acousticness" IS NOT NULL AND "acousticness" IS NOT NULL) AS sb_8_8,
  covar_samp("acousticness", "instrumentalness") FILTER (WHERE "acousticness" IS NOT NULL AND "instrumentalness" IS NOT NULL) AS cv_8_9,
  stddev_samp("acousticness") FILTER (WHERE "acousticness" IS NOT NULL AND "instrumentalness" IS NOT NULL) AS sa_8_9,
  stddev_samp("instrumentalness") FILTER (WHERE "acousticness" IS NOT NULL AND "instrumentalness" IS NOT NULL) AS sb_8_9,
  covar_samp("acousticness", "liveness") FILTER (WHERE "acousticness" IS NOT NULL AND "liveness" IS NOT NULL) AS cv_8_10,
  stddev_samp("acousticness") FILTER (WHERE "acousticness" IS NOT NULL AND "liveness" IS NOT NULL) AS sa_8_10,
  stddev_samp("liveness") FILTER (WHERE "acousticness" IS NOT NULL AND "liveness" IS NOT NULL) AS sb_8_10,
  covar_samp("acousticness", "valence") FILTER (WHERE "acousticness" IS NOT NULL AND "valence" IS NOT NULL) AS cv_8_11,
  stddev_samp("acousticness") FILTER (WHERE "acousticness" IS NOT NULL AND "valence" IS NOT NULL) AS sa_8_11,
  stddev_samp("valence") FILTER (WHERE "acousticness" IS NOT NULL AND "valence" IS NOT NULL) AS sb_8_11,
  covar_samp("acousticness", "tempo") FILTER (WHERE "acousticness" IS NOT NULL AND "tempo" IS NOT NULL) AS cv_8_12,
  stddev_samp("acousticness") FILTER (WHERE "acousticness" IS NOT NULL AND "tempo" IS NOT NULL) AS sa_8_12,
  stddev_samp("tempo") FILTER (WHERE "acousticness" IS NOT NULL AND "tempo" IS NOT NULL) AS sb_8_12,
  covar_samp("acousticness", "time_signature") FILTER (WHERE "acousticness" IS NOT NULL AND "time_signature" IS NOT NULL) AS cv_8_13,
  stddev_samp("acousticness") FILTER (WHERE "acousticness" IS NOT NULL AND "time_signature" IS NOT NULL) AS sa_8_13,
  stddev_samp("time_signature") FILTER (WHERE "acousticness" IS NOT NULL AND "time_signature" IS NOT NULL) AS sb_8_13,
  covar_samp("instrumentalness", "instrumentalness") FILTER (WHERE "instrumentalness" IS NOT NULL AND "instrumentalness" IS NOT NULL) AS cv_9_9,
  stddev_samp("instrumentalness") FILTER (WHERE "instrumentalness" IS NOT NULL AND "instrumentalness" IS NOT NULL) AS sa_9_9,
  stddev_samp("instrumentalness") FILTER (WHERE "instrumentalness" IS NOT NULL AND "instrumentalness" IS NOT NULL) AS sb_9_9,
  covar_samp("instrumentalness", "liveness") FILTER (WHERE "instrumentalness" IS NOT NULL AND "liveness" IS NOT NULL) AS cv_9_10,
  stddev_samp("instrumentalness") FILTER (WHERE "instrumentalness" IS NOT NULL AND "liveness" IS NOT NULL) AS sa_9_10,
  stddev_samp("liveness") FILTER (WHERE "instrumentalness" IS NOT NULL AND "liveness" IS NOT NULL) AS sb_9_10,
  covar_samp("instrumentalness", "valence") FILTER (WHERE "instrumentalness" IS NOT NULL AND "valence" IS NOT NULL) AS cv_9_11,
  stddev_samp("instrumentalness") FILTER (WHERE "instrumentalness" IS NOT NULL AND "valence" IS NOT NULL) AS sa_9_11,
  stddev_samp("valence") FILTER (WHERE "instrumentalness" IS NOT NULL AND "valence" IS NOT NULL) AS sb_9_11,
  covar_samp("instrumentalness", "tempo") FILTER (WHERE "instrumentalness" IS NOT NULL AND "tempo" IS NOT NULL) AS cv_9_12,
  stddev_samp("instrumentalness") FILTER (WHERE "instrumentalness" IS NOT NULL AND "tempo" IS NOT NULL) AS sa_9_12,
  stddev_samp("tempo") FILTER (WHERE "instrumentalness" IS NOT NULL AND "tempo" IS NOT NULL) AS sb_9_12,
  covar_samp("instrumentalness", "time_signature") FILTER (WHERE "instrumentalness" IS NOT NULL AND "time_signature" IS NOT NULL) AS cv_9_13,
  stddev_samp("instrumentalness") FILTER (WHERE "instrumentalness" IS NOT NULL AND "time_signature" IS NOT NULL) AS sa_9_13,
  stddev_samp("time_signature") FILTER (WHERE "instrumentalness" IS NOT NULL AND "time_signature" IS NOT NULL) AS sb_9_13,
  covar_samp("liveness", "liveness") FILTER (WHERE "liveness" IS NOT NULL AND "liveness" IS NOT NULL) AS cv_10_10,
  stddev_samp("liveness") FILTER (WHERE "liveness" IS NOT NULL AND "liveness" IS NOT NULL) AS sa_10_10,
  stddev_samp("liveness") FILTER (WHERE "liveness" IS NOT NULL AND "liveness" IS NOT NULL) AS sb_10_10,
  covar_samp("liveness", "valence") FILTER (WHERE "liveness" IS NOT NULL AND "valence" IS NOT NULL) AS cv_10_11,
  stddev_samp("liveness") FILTER (WHERE "liveness" IS NOT NULL AND "valence" IS NOT NULL) AS sa_10_11,
  stddev_samp("valence") FILTER (WHERE "liveness" IS NOT NULL AND "valence" IS NOT NULL) AS sb_10_11,
  covar_samp("liveness", "tempo") FILTER (WHERE "liveness" IS NOT NULL AND "tempo" IS NOT NULL) AS cv_10_12,
  stddev_samp("liveness") FILTER (WHERE "liveness" IS NOT NULL AND "tempo" IS NOT NULL) AS sa_10_12,
  stddev_samp("tempo") FILTER (WHERE "liveness" IS NOT NULL AND "tempo" IS NOT NULL) AS sb_10_12,
  covar_samp("liveness", "time_signature") FILTER (WHERE "liveness" IS NOT NULL AND "time_signature" IS NOT NULL) AS cv_10_13,
  stddev_samp("liveness") FILTER (WHERE "liveness" IS NOT NULL AND "time_signature" IS NOT NULL) AS sa_10_13,
  stddev_samp("time_signature") FILTER (WHERE "liveness" IS NOT NULL AND "time_signature" IS NOT NULL) AS sb_10_13,
  covar_samp("valence", "valence") FILTER (WHERE "valence" IS NOT NULL AND "valence" IS NOT NULL) AS cv_11_11,
  stddev_samp("valence") FILTER (WHERE "valence" IS NOT NULL AND "valence" IS NOT NULL) AS sa_11_11,
  stddev_samp("valence") FILTER (WHERE "valence" IS NOT NULL AND "valence" IS NOT NULL) AS sb_11_11,
  covar_samp("valence", "tempo") FILTER (WHERE "valence" IS NOT NULL AND "tempo" IS NOT NULL) AS cv_11_12,
  stddev_samp("valence") FILTER (WHERE "valence" IS NOT NULL AND "tempo" IS NOT NULL) AS sa_11_12,
  stddev_samp("tempo") FILTER (WHERE "valence" IS NOT NULL AND "tempo" IS NOT NULL) AS sb_11_12,
  covar_samp("valence", "time_signature") FILTER (WHERE "valence" IS NOT NULL AND "time_signature" IS NOT NULL) AS cv_11_13,
  stddev_samp("valence") FILTER (WHERE "valence" IS NOT NULL AND "time_signature" IS NOT NULL) AS sa_11_13,
  stddev_samp("time_signature") FILTER (WHERE "valence" IS NOT NULL AND "time_signature" IS NOT NULL) AS sb_11_13,
  covar_samp("tempo", "tempo") FILTER (WHERE "tempo" IS NOT NULL AND "tempo" IS NOT NULL) AS cv_12_12,
  stddev_samp("tempo") FILTER (WHERE "tempo" IS NOT NULL AND "tempo" IS NOT NULL) AS sa_12_12,
  stddev_samp("tempo") FILTER (WHERE "tempo" IS NOT NULL AND "tempo" IS NOT NULL) AS sb_12_12,
  covar_samp("tempo", "time_signature") FILTER (WHERE "tempo" IS NOT NULL AND "time_signature" IS NOT NULL) AS cv_12_13,
  stddev_samp("tempo") FILTER (WHERE "tempo" IS NOT NULL AND "time_signature" IS NOT NULL) AS sa_12_13,
  stddev_samp("time_signature") FILTER (WHERE "tempo" IS NOT NULL AND "time_signature" IS NOT NULL) AS sb_12_13,
  covar_samp("time_signature", "time_signature") FILTER (WHERE "time_signature" IS NOT NULL AND "time_signature" IS NOT NULL) AS cv_13_13,
  stddev_samp("time_signature") FILTER (WHERE "time_signature" IS NOT NULL AND "time_signature" IS NOT NULL) AS sa_13_13,
  stddev_samp("time_signature") FILTER (WHERE "time_signature" IS NOT NULL AND "time_signature" IS NOT NULL) AS sb_13_13
FROM nf)
SELECT 'popularity' AS column_a, 'popularity' AS column_b, CAST(CASE WHEN sa_0_0 > 0 AND sb_0_0 > 0 THEN 1.0 END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'popularity' AS column_a, 'duration_ms' AS column_b, CAST(CASE WHEN sa_0_1 > 0 AND sb_0_1 > 0 THEN cv_0_1 / (sa_0_1 * sb_0_1) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'duration_ms', 'popularity', CAST(CASE WHEN sa_0_1 > 0 AND sb_0_1 > 0 THEN cv_0_1 / (sa_0_1 * sb_0_1) END AS DOUBLE) FROM m
UNION ALL SELECT 'popularity' AS column_a, 'danceability' AS column_b, CAST(CASE WHEN sa_0_2 > 0 AND sb_0_2 > 0 THEN cv_0_2 / (sa_0_2 * sb_0_2) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'danceability', 'popularity', CAST(CASE WHEN sa_0_2 > 0 AND sb_0_2 > 0 THEN cv_0_2 / (sa_0_2 * sb_0_2) END AS DOUBLE) FROM m
UNION ALL SELECT 'popularity' AS column_a, 'energy' AS column_b, CAST(CASE WHEN sa_0_3 > 0 AND sb_0_3 > 0 THEN cv_0_3 / (sa_0_3 * sb_0_3) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'energy', 'popularity', CAST(CASE WHEN sa_0_3 > 0 AND sb_0_3 > 0 THEN cv_0_3 / (sa_0_3 * sb_0_3) END AS DOUBLE) FROM m
UNION ALL SELECT 'popularity' AS column_a, 'key' AS column_b, CAST(CASE WHEN sa_0_4 > 0 AND sb_0_4 > 0 THEN cv_0_4 / (sa_0_4 * sb_0_4) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'key', 'popularity', CAST(CASE WHEN sa_0_4 > 0 AND sb_0_4 > 0 THEN cv_0_4 / (sa_0_4 * sb_0_4) END AS DOUBLE) FROM m
UNION ALL SELECT 'popularity' AS column_a, 'loudness' AS column_b, CAST(CASE WHEN sa_0_5 > 0 AND sb_0_5 > 0 THEN cv_0_5 / (sa_0_5 * sb_0_5) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'loudness', 'popularity', CAST(CASE WHEN sa_0_5 > 0 AND sb_0_5 > 0 THEN cv_0_5 / (sa_0_5 * sb_0_5) END AS DOUBLE) FROM m
UNION ALL SELECT 'popularity' AS column_a, 'mode' AS column_b, CAST(CASE WHEN sa_0_6 > 0 AND sb_0_6 > 0 THEN cv_0_6 / (sa_0_6 * sb_0_6) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'mode', 'popularity', CAST(CASE WHEN sa_0_6 > 0 AND sb_0_6 > 0 THEN cv_0_6 / (sa_0_6 * sb_0_6) END AS DOUBLE) FROM m
UNION ALL SELECT 'popularity' AS column_a, 'speechiness' AS column_b, CAST(CASE WHEN sa_0_7 > 0 AND sb_0_7 > 0 THEN cv_0_7 / (sa_0_7 * sb_0_7) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'speechiness', 'popularity', CAST(CASE WHEN sa_0_7 > 0 AND sb_0_7 > 0 THEN cv_0_7 / (sa_0_7 * sb_0_7) END AS DOUBLE) FROM m
UNION ALL SELECT 'popularity' AS column_a, 'acousticness' AS column_b, CAST(CASE WHEN sa_0_8 > 0 AND sb_0_8 > 0 THEN cv_0_8 / (sa_0_8 * sb_0_8) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'acousticness', 'popularity', CAST(CASE WHEN sa_0_8 > 0 AND sb_0_8 > 0 THEN cv_0_8 / (sa_0_8 * sb_0_8) END AS DOUBLE) FROM m
UNION ALL SELECT 'popularity' AS column_a, 'instrumentalness' AS column_b, CAST(CASE WHEN sa_0_9 > 0 AND sb_0_9 > 0 THEN cv_0_9 / (sa_0_9 * sb_0_9) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'instrumentalness', 'popularity', CAST(CASE WHEN sa_0_9 > 0 AND sb_0_9 > 0 THEN cv_0_9 / (sa_0_9 * sb_0_9) END AS DOUBLE) FROM m
UNION ALL SELECT 'popularity' AS column_a, 'liveness' AS column_b, CAST(CASE WHEN sa_0_10 > 0 AND sb_0_10 > 0 THEN cv_0_10 / (sa_0_10 * sb_0_10) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'liveness', 'popularity', CAST(CASE WHEN sa_0_10 > 0 AND sb_0_10 > 0 THEN cv_0_10 / (sa_0_10 * sb_0_10) END AS DOUBLE) FROM m
UNION ALL SELECT 'popularity' AS column_a, 'valence' AS column_b, CAST(CASE WHEN sa_0_11 > 0 AND sb_0_11 > 0 THEN cv_0_11 / (sa_0_11 * sb_0_11) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'valence', 'popularity', CAST(CASE WHEN sa_0_11 > 0 AND sb_0_11 > 0 THEN cv_0_11 / (sa_0_11 * sb_0_11) END AS DOUBLE) FROM m
UNION ALL SELECT 'popularity' AS column_a, 'tempo' AS column_b, CAST(CASE WHEN sa_0_12 > 0 AND sb_0_12 > 0 THEN cv_0_12 / (sa_0_12 * sb_0_12) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'tempo', 'popularity', CAST(CASE WHEN sa_0_12 > 0 AND sb_0_12 > 0 THEN cv_0_12 / (sa_0_12 * sb_0_12) END AS DOUBLE) FROM m
UNION ALL SELECT 'popularity' AS column_a, 'time_signature' AS column_b, CAST(CASE WHEN sa_0_13 > 0 AND sb_0_13 > 0 THEN cv_0_13 / (sa_0_13 * sb_0_13) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'time_signature', 'popularity', CAST(CASE WHEN sa_0_13 > 0 AND sb_0_13 > 0 THEN cv_0_13 / (sa_0_13 * sb_0_13) END AS DOUBLE) FROM m
UNION ALL SELECT 'duration_ms' AS column_a, 'duration_ms' AS column_b, CAST(CASE WHEN sa_1_1 > 0 AND sb_1_1 > 0 THEN 1.0 END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'duration_ms' AS column_a, 'danceability' AS column_b, CAST(CASE WHEN sa_1_2 > 0 AND sb_1_2 > 0 THEN cv_1_2 / (sa_1_2 * sb_1_2) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'danceability', 'duration_ms', CAST(CASE WHEN sa_1_2 > 0 AND sb_1_2 > 0 THEN cv_1_2 / (sa_1_2 * sb_1_2) END AS DOUBLE) FROM m
UNION ALL SELECT 'duration_ms' AS column_a, 'energy' AS column_b, CAST(CASE WHEN sa_1_3 > 0 AND sb_1_3 > 0 THEN cv_1_3 / (sa_1_3 * sb_1_3) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'energy', 'duration_ms', CAST(CASE WHEN sa_1_3 > 0 AND sb_1_3 > 0 THEN cv_1_3 / (sa_1_3 * sb_1_3) END AS DOUBLE) FROM m
UNION ALL SELECT 'duration_ms' AS column_a, 'key' AS column_b, CAST(CASE WHEN sa_1_4 > 0 AND sb_1_4 > 0 THEN cv_1_4 / (sa_1_4 * sb_1_4) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'key', 'duration_ms', CAST(CASE WHEN sa_1_4 > 0 AND sb_1_4 > 0 THEN cv_1_4 / (sa_1_4 * sb_1_4) END AS DOUBLE) FROM m
UNION ALL SELECT 'duration_ms' AS column_a, 'loudness' AS column_b, CAST(CASE WHEN sa_1_5 > 0 AND sb_1_5 > 0 THEN cv_1_5 / (sa_1_5 * sb_1_5) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'loudness', 'duration_ms', CAST(CASE WHEN sa_1_5 > 0 AND sb_1_5 > 0 THEN cv_1_5 / (sa_1_5 * sb_1_5) END AS DOUBLE) FROM m
UNION ALL SELECT 'duration_ms' AS column_a, 'mode' AS column_b, CAST(CASE WHEN sa_1_6 > 0 AND sb_1_6 > 0 THEN cv_1_6 / (sa_1_6 * sb_1_6) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'mode', 'duration_ms', CAST(CASE WHEN sa_1_6 > 0 AND sb_1_6 > 0 THEN cv_1_6 / (sa_1_6 * sb_1_6) END AS DOUBLE) FROM m
UNION ALL SELECT 'duration_ms' AS column_a, 'speechiness' AS column_b, CAST(CASE WHEN sa_1_7 > 0 AND sb_1_7 > 0 THEN cv_1_7 / (sa_1_7 * sb_1_7) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'speechiness', 'duration_ms', CAST(CASE WHEN sa_1_7 > 0 AND sb_1_7 > 0 THEN cv_1_7 / (sa_1_7 * sb_1_7) END AS DOUBLE) FROM m
UNION ALL SELECT 'duration_ms' AS column_a, 'acousticness' AS column_b, CAST(CASE WHEN sa_1_8 > 0 AND sb_1_8 > 0 THEN cv_1_8 / (sa_1_8 * sb_1_8) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'acousticness', 'duration_ms', CAST(CASE WHEN sa_1_8 > 0 AND sb_1_8 > 0 THEN cv_1_8 / (sa_1_8 * sb_1_8) END AS DOUBLE) FROM m
UNION ALL SELECT 'duration_ms' AS column_a, 'instrumentalness' AS column_b, CAST(CASE WHEN sa_1_9 > 0 AND sb_1_9 > 0 THEN cv_1_9 / (sa_1_9 * sb_1_9) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'instrumentalness', 'duration_ms', CAST(CASE WHEN sa_1_9 > 0 AND sb_1_9 > 0 THEN cv_1_9 / (sa_1_9 * sb_1_9) END AS DOUBLE) FROM m
UNION ALL SELECT 'duration_ms' AS column_a, 'liveness' AS column_b, CAST(CASE WHEN sa_1_10 > 0 AND sb_1_10 > 0 THEN cv_1_10 / (sa_1_10 * sb_1_10) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'liveness', 'duration_ms', CAST(CASE WHEN sa_1_10 > 0 AND sb_1_10 > 0 THEN cv_1_10 / (sa_1_10 * sb_1_10) END AS DOUBLE) FROM m
UNION ALL SELECT 'duration_ms' AS column_a, 'valence' AS column_b, CAST(CASE WHEN sa_1_11 > 0 AND sb_1_11 > 0 THEN cv_1_11 / (sa_1_11 * sb_1_11) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'valence', 'duration_ms', CAST(CASE WHEN sa_1_11 > 0 AND sb_1_11 > 0 THEN cv_1_11 / (sa_1_11 * sb_1_11) END AS DOUBLE) FROM m
UNION ALL SELECT 'duration_ms' AS column_a, 'tempo' AS column_b, CAST(CASE WHEN sa_1_12 > 0 AND sb_1_12 > 0 THEN cv_1_12 / (sa_1_12 * sb_1_12) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'tempo', 'duration_ms', CAST(CASE WHEN sa_1_12 > 0 AND sb_1_12 > 0 THEN cv_1_12 / (sa_1_12 * sb_1_12) END AS DOUBLE) FROM m
UNION ALL SELECT 'duration_ms' AS column_a, 'time_signature' AS column_b, CAST(CASE WHEN sa_1_13 > 0 AND sb_1_13 > 0 THEN cv_1_13 / (sa_1_13 * sb_1_13) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'time_signature', 'duration_ms', CAST(CASE WHEN sa_1_13 > 0 AND sb_1_13 > 0 THEN cv_1_13 / (sa_1_13 * sb_1_13) END AS DOUBLE) FROM m
UNION ALL SELECT 'danceability' AS column_a, 'danceability' AS column_b, CAST(CASE WHEN sa_2_2 > 0 AND sb_2_2 > 0 THEN 1.0 END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'danceability' AS column_a, 'energy' AS column_b, CAST(CASE WHEN sa_2_3 > 0 AND sb_2_3 > 0 THEN cv_2_3 / (sa_2_3 * sb_2_3) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'energy', 'danceability', CAST(CASE WHEN sa_2_3 > 0 AND sb_2_3 > 0 THEN cv_2_3 / (sa_2_3 * sb_2_3) END AS DOUBLE) FROM m
UNION ALL SELECT 'danceability' AS column_a, 'key' AS column_b, CAST(CASE WHEN sa_2_4 > 0 AND sb_2_4 > 0 THEN cv_2_4 / (sa_2_4 * sb_2_4) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'key', 'danceability', CAST(CASE WHEN sa_2_4 > 0 AND sb_2_4 > 0 THEN cv_2_4 / (sa_2_4 * sb_2_4) END AS DOUBLE) FROM m
UNION ALL SELECT 'danceability' AS column_a, 'loudness' AS column_b, CAST(CASE WHEN sa_2_5 > 0 AND sb_2_5 > 0 THEN cv_2_5 / (sa_2_5 * sb_2_5) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'loudness', 'danceability', CAST(CASE WHEN sa_2_5 > 0 AND sb_2_5 > 0 THEN cv_2_5 / (sa_2_5 * sb_2_5) END AS DOUBLE) FROM m
UNION ALL SELECT 'danceability' AS column_a, 'mode' AS column_b, CAST(CASE WHEN sa_2_6 > 0 AND sb_2_6 > 0 THEN cv_2_6 / (sa_2_6 * sb_2_6) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'mode', 'danceability', CAST(CASE WHEN sa_2_6 > 0 AND sb_2_6 > 0 THEN cv_2_6 / (sa_2_6 * sb_2_6) END AS DOUBLE) FROM m
UNION ALL SELECT 'danceability' AS column_a, 'speechiness' AS column_b, CAST(CASE WHEN sa_2_7 > 0 AND sb_2_7 > 0 THEN cv_2_7 / (sa_2_7 * sb_2_7) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'speechiness', 'danceability', CAST(CASE WHEN sa_2_7 > 0 AND sb_2_7 > 0 THEN cv_2_7 / (sa_2_7 * sb_2_7) END AS DOUBLE) FROM m
UNION ALL SELECT 'danceability' AS column_a, 'acousticness' AS column_b, CAST(CASE WHEN sa_2_8 > 0 AND sb_2_8 > 0 THEN cv_2_8 / (sa_2_8 * sb_2_8) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'acousticness', 'danceability', CAST(CASE WHEN sa_2_8 > 0 AND sb_2_8 > 0 THEN cv_2_8 / (sa_2_8 * sb_2_8) END AS DOUBLE) FROM m
UNION ALL SELECT 'danceability' AS column_a, 'instrumentalness' AS column_b, CAST(CASE WHEN sa_2_9 > 0 AND sb_2_9 > 0 THEN cv_2_9 / (sa_2_9 * sb_2_9) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'instrumentalness', 'danceability', CAST(CASE WHEN sa_2_9 > 0 AND sb_2_9 > 0 THEN cv_2_9 / (sa_2_9 * sb_2_9) END AS DOUBLE) FROM m
UNION ALL SELECT 'danceability' AS column_a, 'liveness' AS column_b, CAST(CASE WHEN sa_2_10 > 0 AND sb_2_10 > 0 THEN cv_2_10 / (sa_2_10 * sb_2_10) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'liveness', 'danceability', CAST(CASE WHEN sa_2_10 > 0 AND sb_2_10 > 0 THEN cv_2_10 / (sa_2_10 * sb_2_10) END AS DOUBLE) FROM m
UNION ALL SELECT 'danceability' AS column_a, 'valence' AS column_b, CAST(CASE WHEN sa_2_11 > 0 AND sb_2_11 > 0 THEN cv_2_11 / (sa_2_11 * sb_2_11) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'valence', 'danceability', CAST(CASE WHEN sa_2_11 > 0 AND sb_2_11 > 0 THEN cv_2_11 / (sa_2_11 * sb_2_11) END AS DOUBLE) FROM m
UNION ALL SELECT 'danceability' AS column_a, 'tempo' AS column_b, CAST(CASE WHEN sa_2_12 > 0 AND sb_2_12 > 0 THEN cv_2_12 / (sa_2_12 * sb_2_12) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'tempo', 'danceability', CAST(CASE WHEN sa_2_12 > 0 AND sb_2_12 > 0 THEN cv_2_12 / (sa_2_12 * sb_2_12) END AS DOUBLE) FROM m
UNION ALL SELECT 'danceability' AS column_a, 'time_signature' AS column_b, CAST(CASE WHEN sa_2_13 > 0 AND sb_2_13 > 0 THEN cv_2_13 / (sa_2_13 * sb_2_13) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'time_signature', 'danceability', CAST(CASE WHEN sa_2_13 > 0 AND sb_2_13 > 0 THEN cv_2_13 / (sa_2_13 * sb_2_13) END AS DOUBLE) FROM m
UNION ALL SELECT 'energy' AS column_a, 'energy' AS column_b, CAST(CASE WHEN sa_3_3 > 0 AND sb_3_3 > 0 THEN 1.0 END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'energy' AS column_a, 'key' AS column_b, CAST(CASE WHEN sa_3_4 > 0 AND sb_3_4 > 0 THEN cv_3_4 / (sa_3_4 * sb_3_4) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'key', 'energy', CAST(CASE WHEN sa_3_4 > 0 AND sb_3_4 > 0 THEN cv_3_4 / (sa_3_4 * sb_3_4) END AS DOUBLE) FROM m
UNION ALL SELECT 'energy' AS column_a, 'loudness' AS column_b, CAST(CASE WHEN sa_3_5 > 0 AND sb_3_5 > 0 THEN cv_3_5 / (sa_3_5 * sb_3_5) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'loudness', 'energy', CAST(CASE WHEN sa_3_5 > 0 AND sb_3_5 > 0 THEN cv_3_5 / (sa_3_5 * sb_3_5) END AS DOUBLE) FROM m
UNION ALL SELECT 'energy' AS column_a, 'mode' AS column_b, CAST(CASE WHEN sa_3_6 > 0 AND sb_3_6 > 0 THEN cv_3_6 / (sa_3_6 * sb_3_6) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'mode', 'energy', CAST(CASE WHEN sa_3_6 > 0 AND sb_3_6 > 0 THEN cv_3_6 / (sa_3_6 * sb_3_6) END AS DOUBLE) FROM m
UNION ALL SELECT 'energy' AS column_a, 'speechiness' AS column_b, CAST(CASE WHEN sa_3_7 > 0 AND sb_3_7 > 0 THEN cv_3_7 / (sa_3_7 * sb_3_7) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'speechiness', 'energy', CAST(CASE WHEN sa_3_7 > 0 AND sb_3_7 > 0 THEN cv_3_7 / (sa_3_7 * sb_3_7) END AS DOUBLE) FROM m
UNION ALL SELECT 'energy' AS column_a, 'acousticness' AS column_b, CAST(CASE WHEN sa_3_8 > 0 AND sb_3_8 > 0 THEN cv_3_8 / (sa_3_8 * sb_3_8) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'acousticness', 'energy', CAST(CASE WHEN sa_3_8 > 0 AND sb_3_8 > 0 THEN cv_3_8 / (sa_3_8 * sb_3_8) END AS DOUBLE) FROM m
UNION ALL SELECT 'energy' AS column_a, 'instrumentalness' AS column_b, CAST(CASE WHEN sa_3_9 > 0 AND sb_3_9 > 0 THEN cv_3_9 / (sa_3_9 * sb_3_9) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'instrumentalness', 'energy', CAST(CASE WHEN sa_3_9 > 0 AND sb_3_9 > 0 THEN cv_3_9 / (sa_3_9 * sb_3_9) END AS DOUBLE) FROM m
UNION ALL SELECT 'energy' AS column_a, 'liveness' AS column_b, CAST(CASE WHEN sa_3_10 > 0 AND sb_3_10 > 0 THEN cv_3_10 / (sa_3_10 * sb_3_10) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'liveness', 'energy', CAST(CASE WHEN sa_3_10 > 0 AND sb_3_10 > 0 THEN cv_3_10 / (sa_3_10 * sb_3_10) END AS DOUBLE) FROM m
UNION ALL SELECT 'energy' AS column_a, 'valence' AS column_b, CAST(CASE WHEN sa_3_11 > 0 AND sb_3_11 > 0 THEN cv_3_11 / (sa_3_11 * sb_3_11) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'valence', 'energy', CAST(CASE WHEN sa_3_11 > 0 AND sb_3_11 > 0 THEN cv_3_11 / (sa_3_11 * sb_3_11) END AS DOUBLE) FROM m
UNION ALL SELECT 'energy' AS column_a, 'tempo' AS column_b, CAST(CASE WHEN sa_3_12 > 0 AND sb_3_12 > 0 THEN cv_3_12 / (sa_3_12 * sb_3_12) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'tempo', 'energy', CAST(CASE WHEN sa_3_12 > 0 AND sb_3_12 > 0 THEN cv_3_12 / (sa_3_12 * sb_3_12) END AS DOUBLE) FROM m
UNION ALL SELECT 'energy' AS column_a, 'time_signature' AS column_b, CAST(CASE WHEN sa_3_13 > 0 AND sb_3_13 > 0 THEN cv_3_13 / (sa_3_13 * sb_3_13) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'time_signature', 'energy', CAST(CASE WHEN sa_3_13 > 0 AND sb_3_13 > 0 THEN cv_3_13 / (sa_3_13 * sb_3_13) END AS DOUBLE) FROM m
UNION ALL SELECT 'key' AS column_a, 'key' AS column_b, CAST(CASE WHEN sa_4_4 > 0 AND sb_4_4 > 0 THEN 1.0 END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'key' AS column_a, 'loudness' AS column_b, CAST(CASE WHEN sa_4_5 > 0 AND sb_4_5 > 0 THEN cv_4_5 / (sa_4_5 * sb_4_5) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'loudness', 'key', CAST(CASE WHEN sa_4_5 > 0 AND sb_4_5 > 0 THEN cv_4_5 / (sa_4_5 * sb_4_5) END AS DOUBLE) FROM m
UNION ALL SELECT 'key' AS column_a, 'mode' AS column_b, CAST(CASE WHEN sa_4_6 > 0 AND sb_4_6 > 0 THEN cv_4_6 / (sa_4_6 * sb_4_6) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'mode', 'key', CAST(CASE WHEN sa_4_6 > 0 AND sb_4_6 > 0 THEN cv_4_6 / (sa_4_6 * sb_4_6) END AS DOUBLE) FROM m
UNION ALL SELECT 'key' AS column_a, 'speechiness' AS column_b, CAST(CASE WHEN sa_4_7 > 0 AND sb_4_7 > 0 THEN cv_4_7 / (sa_4_7 * sb_4_7) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'speechiness', 'key', CAST(CASE WHEN sa_4_7 > 0 AND sb_4_7 > 0 THEN cv_4_7 / (sa_4_7 * sb_4_7) END AS DOUBLE) FROM m
UNION ALL SELECT 'key' AS column_a, 'acousticness' AS column_b, CAST(CASE WHEN sa_4_8 > 0 AND sb_4_8 > 0 THEN cv_4_8 / (sa_4_8 * sb_4_8) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'acousticness', 'key', CAST(CASE WHEN sa_4_8 > 0 AND sb_4_8 > 0 THEN cv_4_8 / (sa_4_8 * sb_4_8) END AS DOUBLE) FROM m
UNION ALL SELECT 'key' AS column_a, 'instrumentalness' AS column_b, CAST(CASE WHEN sa_4_9 > 0 AND sb_4_9 > 0 THEN cv_4_9 / (sa_4_9 * sb_4_9) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'instrumentalness', 'key', CAST(CASE WHEN sa_4_9 > 0 AND sb_4_9 > 0 THEN cv_4_9 / (sa_4_9 * sb_4_9) END AS DOUBLE) FROM m
UNION ALL SELECT 'key' AS column_a, 'liveness' AS column_b, CAST(CASE WHEN sa_4_10 > 0 AND sb_4_10 > 0 THEN cv_4_10 / (sa_4_10 * sb_4_10) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'liveness', 'key', CAST(CASE WHEN sa_4_10 > 0 AND sb_4_10 > 0 THEN cv_4_10 / (sa_4_10 * sb_4_10) END AS DOUBLE) FROM m
UNION ALL SELECT 'key' AS column_a, 'valence' AS column_b, CAST(CASE WHEN sa_4_11 > 0 AND sb_4_11 > 0 THEN cv_4_11 / (sa_4_11 * sb_4_11) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'valence', 'key', CAST(CASE WHEN sa_4_11 > 0 AND sb_4_11 > 0 THEN cv_4_11 / (sa_4_11 * sb_4_11) END AS DOUBLE) FROM m
UNION ALL SELECT 'key' AS column_a, 'tempo' AS column_b, CAST(CASE WHEN sa_4_12 > 0 AND sb_4_12 > 0 THEN cv_4_12 / (sa_4_12 * sb_4_12) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'tempo', 'key', CAST(CASE WHEN sa_4_12 > 0 AND sb_4_12 > 0 THEN cv_4_12 / (sa_4_12 * sb_4_12) END AS DOUBLE) FROM m
UNION ALL SELECT 'key' AS column_a, 'time_signature' AS column_b, CAST(CASE WHEN sa_4_13 > 0 AND sb_4_13 > 0 THEN cv_4_13 / (sa_4_13 * sb_4_13) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'time_signature', 'key', CAST(CASE WHEN sa_4_13 > 0 AND sb_4_13 > 0 THEN cv_4_13 / (sa_4_13 * sb_4_13) END AS DOUBLE) FROM m
UNION ALL SELECT 'loudness' AS column_a, 'loudness' AS column_b, CAST(CASE WHEN sa_5_5 > 0 AND sb_5_5 > 0 THEN 1.0 END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'loudness' AS column_a, 'mode' AS column_b, CAST(CASE WHEN sa_5_6 > 0 AND sb_5_6 > 0 THEN cv_5_6 / (sa_5_6 * sb_5_6) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'mode', 'loudness', CAST(CASE WHEN sa_5_6 > 0 AND sb_5_6 > 0 THEN cv_5_6 / (sa_5_6 * sb_5_6) END AS DOUBLE) FROM m
UNION ALL SELECT 'loudness' AS column_a, 'speechiness' AS column_b, CAST(CASE WHEN sa_5_7 > 0 AND sb_5_7 > 0 THEN cv_5_7 / (sa_5_7 * sb_5_7) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'speechiness', 'loudness', CAST(CASE WHEN sa_5_7 > 0 AND sb_5_7 > 0 THEN cv_5_7 / (sa_5_7 * sb_5_7) END AS DOUBLE) FROM m
UNION ALL SELECT 'loudness' AS column_a, 'acousticness' AS column_b, CAST(CASE WHEN sa_5_8 > 0 AND sb_5_8 > 0 THEN cv_5_8 / (sa_5_8 * sb_5_8) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'acousticness', 'loudness', CAST(CASE WHEN sa_5_8 > 0 AND sb_5_8 > 0 THEN cv_5_8 / (sa_5_8 * sb_5_8) END AS DOUBLE) FROM m
UNION ALL SELECT 'loudness' AS column_a, 'instrumentalness' AS column_b, CAST(CASE WHEN sa_5_9 > 0 AND sb_5_9 > 0 THEN cv_5_9 / (sa_5_9 * sb_5_9) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'instrumentalness', 'loudness', CAST(CASE WHEN sa_5_9 > 0 AND sb_5_9 > 0 THEN cv_5_9 / (sa_5_9 * sb_5_9) END AS DOUBLE) FROM m
UNION ALL SELECT 'loudness' AS column_a, 'liveness' AS column_b, CAST(CASE WHEN sa_5_10 > 0 AND sb_5_10 > 0 THEN cv_5_10 / (sa_5_10 * sb_5_10) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'liveness', 'loudness', CAST(CASE WHEN sa_5_10 > 0 AND sb_5_10 > 0 THEN cv_5_10 / (sa_5_10 * sb_5_10) END AS DOUBLE) FROM m
UNION ALL SELECT 'loudness' AS column_a, 'valence' AS column_b, CAST(CASE WHEN sa_5_11 > 0 AND sb_5_11 > 0 THEN cv_5_11 / (sa_5_11 * sb_5_11) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'valence', 'loudness', CAST(CASE WHEN sa_5_11 > 0 AND sb_5_11 > 0 THEN cv_5_11 / (sa_5_11 * sb_5_11) END AS DOUBLE) FROM m
UNION ALL SELECT 'loudness' AS column_a, 'tempo' AS column_b, CAST(CASE WHEN sa_5_12 > 0 AND sb_5_12 > 0 THEN cv_5_12 / (sa_5_12 * sb_5_12) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'tempo', 'loudness', CAST(CASE WHEN sa_5_12 > 0 AND sb_5_12 > 0 THEN cv_5_12 / (sa_5_12 * sb_5_12) END AS DOUBLE) FROM m
UNION ALL SELECT 'loudness' AS column_a, 'time_signature' AS column_b, CAST(CASE WHEN sa_5_13 > 0 AND sb_5_13 > 0 THEN cv_5_13 / (sa_5_13 * sb_5_13) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'time_signature', 'loudness', CAST(CASE WHEN sa_5_13 > 0 AND sb_5_13 > 0 THEN cv_5_13 / (sa_5_13 * sb_5_13) END AS DOUBLE) FROM m
UNION ALL SELECT 'mode' AS column_a, 'mode' AS column_b, CAST(CASE WHEN sa_6_6 > 0 AND sb_6_6 > 0 THEN 1.0 END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'mode' AS column_a, 'speechiness' AS column_b, CAST(CASE WHEN sa_6_7 > 0 AND sb_6_7 > 0 THEN cv_6_7 / (sa_6_7 * sb_6_7) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'speechiness', 'mode', CAST(CASE WHEN sa_6_7 > 0 AND sb_6_7 > 0 THEN cv_6_7 / (sa_6_7 * sb_6_7) END AS DOUBLE) FROM m
UNION ALL SELECT 'mode' AS column_a, 'acousticness' AS column_b, CAST(CASE WHEN sa_6_8 > 0 AND sb_6_8 > 0 THEN cv_6_8 / (sa_6_8 * sb_6_8) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'acousticness', 'mode', CAST(CASE WHEN sa_6_8 > 0 AND sb_6_8 > 0 THEN cv_6_8 / (sa_6_8 * sb_6_8) END AS DOUBLE) FROM m
UNION ALL SELECT 'mode' AS column_a, 'instrumentalness' AS column_b, CAST(CASE WHEN sa_6_9 > 0 AND sb_6_9 > 0 THEN cv_6_9 / (sa_6_9 * sb_6_9) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'instrumentalness', 'mode', CAST(CASE WHEN sa_6_9 > 0 AND sb_6_9 > 0 THEN cv_6_9 / (sa_6_9 * sb_6_9) END AS DOUBLE) FROM m
UNION ALL SELECT 'mode' AS column_a, 'liveness' AS column_b, CAST(CASE WHEN sa_6_10 > 0 AND sb_6_10 > 0 THEN cv_6_10 / (sa_6_10 * sb_6_10) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'liveness', 'mode', CAST(CASE WHEN sa_6_10 > 0 AND sb_6_10 > 0 THEN cv_6_10 / (sa_6_10 * sb_6_10) END AS DOUBLE) FROM m
UNION ALL SELECT 'mode' AS column_a, 'valence' AS column_b, CAST(CASE WHEN sa_6_11 > 0 AND sb_6_11 > 0 THEN cv_6_11 / (sa_6_11 * sb_6_11) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'valence', 'mode', CAST(CASE WHEN sa_6_11 > 0 AND sb_6_11 > 0 THEN cv_6_11 / (sa_6_11 * sb_6_11) END AS DOUBLE) FROM m
UNION ALL SELECT 'mode' AS column_a, 'tempo' AS column_b, CAST(CASE WHEN sa_6_12 > 0 AND sb_6_12 > 0 THEN cv_6_12 / (sa_6_12 * sb_6_12) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'tempo', 'mode', CAST(CASE WHEN sa_6_12 > 0 AND sb_6_12 > 0 THEN cv_6_12 / (sa_6_12 * sb_6_12) END AS DOUBLE) FROM m
UNION ALL SELECT 'mode' AS column_a, 'time_signature' AS column_b, CAST(CASE WHEN sa_6_13 > 0 AND sb_6_13 > 0 THEN cv_6_13 / (sa_6_13 * sb_6_13) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'time_signature', 'mode', CAST(CASE WHEN sa_6_13 > 0 AND sb_6_13 > 0 THEN cv_6_13 / (sa_6_13 * sb_6_13) END AS DOUBLE) FROM m
UNION ALL SELECT 'speechiness' AS column_a, 'speechiness' AS column_b, CAST(CASE WHEN sa_7_7 > 0 AND sb_7_7 > 0 THEN 1.0 END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'speechiness' AS column_a, 'acousticness' AS column_b, CAST(CASE WHEN sa_7_8 > 0 AND sb_7_8 > 0 THEN cv_7_8 / (sa_7_8 * sb_7_8) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'acousticness', 'speechiness', CAST(CASE WHEN sa_7_8 > 0 AND sb_7_8 > 0 THEN cv_7_8 / (sa_7_8 * sb_7_8) END AS DOUBLE) FROM m
UNION ALL SELECT 'speechiness' AS column_a, 'instrumentalness' AS column_b, CAST(CASE WHEN sa_7_9 > 0 AND sb_7_9 > 0 THEN cv_7_9 / (sa_7_9 * sb_7_9) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'instrumentalness', 'speechiness', CAST(CASE WHEN sa_7_9 > 0 AND sb_7_9 > 0 THEN cv_7_9 / (sa_7_9 * sb_7_9) END AS DOUBLE) FROM m
UNION ALL SELECT 'speechiness' AS column_a, 'liveness' AS column_b, CAST(CASE WHEN sa_7_10 > 0 AND sb_7_10 > 0 THEN cv_7_10 / (sa_7_10 * sb_7_10) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'liveness', 'speechiness', CAST(CASE WHEN sa_7_10 > 0 AND sb_7_10 > 0 THEN cv_7_10 / (sa_7_10 * sb_7_10) END AS DOUBLE) FROM m
UNION ALL SELECT 'speechiness' AS column_a, 'valence' AS column_b, CAST(CASE WHEN sa_7_11 > 0 AND sb_7_11 > 0 THEN cv_7_11 / (sa_7_11 * sb_7_11) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'valence', 'speechiness', CAST(CASE WHEN sa_7_11 > 0 AND sb_7_11 > 0 THEN cv_7_11 / (sa_7_11 * sb_7_11) END AS DOUBLE) FROM m
UNION ALL SELECT 'speechiness' AS column_a, 'tempo' AS column_b, CAST(CASE WHEN sa_7_12 > 0 AND sb_7_12 > 0 THEN cv_7_12 / (sa_7_12 * sb_7_12) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'tempo', 'speechiness', CAST(CASE WHEN sa_7_12 > 0 AND sb_7_12 > 0 THEN cv_7_12 / (sa_7_12 * sb_7_12) END AS DOUBLE) FROM m
UNION ALL SELECT 'speechiness' AS column_a, 'time_signature' AS column_b, CAST(CASE WHEN sa_7_13 > 0 AND sb_7_13 > 0 THEN cv_7_13 / (sa_7_13 * sb_7_13) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'time_signature', 'speechiness', CAST(CASE WHEN sa_7_13 > 0 AND sb_7_13 > 0 THEN cv_7_13 / (sa_7_13 * sb_7_13) END AS DOUBLE) FROM m
UNION ALL SELECT 'acousticness' AS column_a, 'acousticness' AS column_b, CAST(CASE WHEN sa_8_8 > 0 AND sb_8_8 > 0 THEN 1.0 END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'acousticness' AS column_a, 'instrumentalness' AS column_b, CAST(CASE WHEN sa_8_9 > 0 AND sb_8_9 > 0 THEN cv_8_9 / (sa_8_9 * sb_8_9) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'instrumentalness', 'acousticness', CAST(CASE WHEN sa_8_9 > 0 AND sb_8_9 > 0 THEN cv_8_9 / (sa_8_9 * sb_8_9) END AS DOUBLE) FROM m
UNION ALL SELECT 'acousticness' AS column_a, 'liveness' AS column_b, CAST(CASE WHEN sa_8_10 > 0 AND sb_8_10 > 0 THEN cv_8_10 / (sa_8_10 * sb_8_10) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'liveness', 'acousticness', CAST(CASE WHEN sa_8_10 > 0 AND sb_8_10 > 0 THEN cv_8_10 / (sa_8_10 * sb_8_10) END AS DOUBLE) FROM m
UNION ALL SELECT 'acousticness' AS column_a, 'valence' AS column_b, CAST(CASE WHEN sa_8_11 > 0 AND sb_8_11 > 0 THEN cv_8_11 / (sa_8_11 * sb_8_11) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'valence', 'acousticness', CAST(CASE WHEN sa_8_11 > 0 AND sb_8_11 > 0 THEN cv_8_11 / (sa_8_11 * sb_8_11) END AS DOUBLE) FROM m
UNION ALL SELECT 'acousticness' AS column_a, 'tempo' AS column_b, CAST(CASE WHEN sa_8_12 > 0 AND sb_8_12 > 0 THEN cv_8_12 / (sa_8_12 * sb_8_12) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'tempo', 'acousticness', CAST(CASE WHEN sa_8_12 > 0 AND sb_8_12 > 0 THEN cv_8_12 / (sa_8_12 * sb_8_12) END AS DOUBLE) FROM m
UNION ALL SELECT 'acousticness' AS column_a, 'time_signature' AS column_b, CAST(CASE WHEN sa_8_13 > 0 AND sb_8_13 > 0 THEN cv_8_13 / (sa_8_13 * sb_8_13) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'time_signature', 'acousticness', CAST(CASE WHEN sa_8_13 > 0 AND sb_8_13 > 0 THEN cv_8_13 / (sa_8_13 * sb_8_13) END AS DOUBLE) FROM m
UNION ALL SELECT 'instrumentalness' AS column_a, 'instrumentalness' AS column_b, CAST(CASE WHEN sa_9_9 > 0 AND sb_9_9 > 0 THEN 1.0 END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'instrumentalness' AS column_a, 'liveness' AS column_b, CAST(CASE WHEN sa_9_10 > 0 AND sb_9_10 > 0 THEN cv_9_10 / (sa_9_10 * sb_9_10) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'liveness', 'instrumentalness', CAST(CASE WHEN sa_9_10 > 0 AND sb_9_10 > 0 THEN cv_9_10 / (sa_9_10 * sb_9_10) END AS DOUBLE) FROM m
UNION ALL SELECT 'instrumentalness' AS column_a, 'valence' AS column_b, CAST(CASE WHEN sa_9_11 > 0 AND sb_9_11 > 0 THEN cv_9_11 / (sa_9_11 * sb_9_11) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'valence', 'instrumentalness', CAST(CASE WHEN sa_9_11 > 0 AND sb_9_11 > 0 THEN cv_9_11 / (sa_9_11 * sb_9_11) END AS DOUBLE) FROM m
UNION ALL SELECT 'instrumentalness' AS column_a, 'tempo' AS column_b, CAST(CASE WHEN sa_9_12 > 0 AND sb_9_12 > 0 THEN cv_9_12 / (sa_9_12 * sb_9_12) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'tempo', 'instrumentalness', CAST(CASE WHEN sa_9_12 > 0 AND sb_9_12 > 0 THEN cv_9_12 / (sa_9_12 * sb_9_12) END AS DOUBLE) FROM m
UNION ALL SELECT 'instrumentalness' AS column_a, 'time_signature' AS column_b, CAST(CASE WHEN sa_9_13 > 0 AND sb_9_13 > 0 THEN cv_9_13 / (sa_9_13 * sb_9_13) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'time_signature', 'instrumentalness', CAST(CASE WHEN sa_9_13 > 0 AND sb_9_13 > 0 THEN cv_9_13 / (sa_9_13 * sb_9_13) END AS DOUBLE) FROM m
UNION ALL SELECT 'liveness' AS column_a, 'liveness' AS column_b, CAST(CASE WHEN sa_10_10 > 0 AND sb_10_10 > 0 THEN 1.0 END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'liveness' AS column_a, 'valence' AS column_b, CAST(CASE WHEN sa_10_11 > 0 AND sb_10_11 > 0 THEN cv_10_11 / (sa_10_11 * sb_10_11) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'valence', 'liveness', CAST(CASE WHEN sa_10_11 > 0 AND sb_10_11 > 0 THEN cv_10_11 / (sa_10_11 * sb_10_11) END AS DOUBLE) FROM m
UNION ALL SELECT 'liveness' AS column_a, 'tempo' AS column_b, CAST(CASE WHEN sa_10_12 > 0 AND sb_10_12 > 0 THEN cv_10_12 / (sa_10_12 * sb_10_12) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'tempo', 'liveness', CAST(CASE WHEN sa_10_12 > 0 AND sb_10_12 > 0 THEN cv_10_12 / (sa_10_12 * sb_10_12) END AS DOUBLE) FROM m
UNION ALL SELECT 'liveness' AS column_a, 'time_signature' AS column_b, CAST(CASE WHEN sa_10_13 > 0 AND sb_10_13 > 0 THEN cv_10_13 / (sa_10_13 * sb_10_13) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'time_signature', 'liveness', CAST(CASE WHEN sa_10_13 > 0 AND sb_10_13 > 0 THEN cv_10_13 / (sa_10_13 * sb_10_13) END AS DOUBLE) FROM m
UNION ALL SELECT 'valence' AS column_a, 'valence' AS column_b, CAST(CASE WHEN sa_11_11 > 0 AND sb_11_11 > 0 THEN 1.0 END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'valence' AS column_a, 'tempo' AS column_b, CAST(CASE WHEN sa_11_12 > 0 AND sb_11_12 > 0 THEN cv_11_12 / (sa_11_12 * sb_11_12) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'tempo', 'valence', CAST(CASE WHEN sa_11_12 > 0 AND sb_11_12 > 0 THEN cv_11_12 / (sa_11_12 * sb_11_12) END AS DOUBLE) FROM m
UNION ALL SELECT 'valence' AS column_a, 'time_signature' AS column_b, CAST(CASE WHEN sa_11_13 > 0 AND sb_11_13 > 0 THEN cv_11_13 / (sa_11_13 * sb_11_13) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'time_signature', 'valence', CAST(CASE WHEN sa_11_13 > 0 AND sb_11_13 > 0 THEN cv_11_13 / (sa_11_13 * sb_11_13) END AS DOUBLE) FROM m
UNION ALL SELECT 'tempo' AS column_a, 'tempo' AS column_b, CAST(CASE WHEN sa_12_12 > 0 AND sb_12_12 > 0 THEN 1.0 END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'tempo' AS column_a, 'time_signature' AS column_b, CAST(CASE WHEN sa_12_13 > 0 AND sb_12_13 > 0 THEN cv_12_13 / (sa_12_13 * sb_12_13) END AS DOUBLE) AS corr FROM m
UNION ALL SELECT 'time_signature', 'tempo', CAST(CASE WHEN sa_12_13 > 0 AND sb_12_13 > 0 THEN cv_12_13 / (sa_12_13 * sb_12_13) END AS DOUBLE) FROM m
UNION ALL SELECT 'time_signature' AS column_a, 'time_signature' AS column_b, CAST(CASE WHEN sa_13_13 > 0 AND sb_13_13 > 0 THEN 1.0 END AS DOUBLE) AS corr FROM m
