-- Type, non-null and null counts of every raw column after null tokens and NaN.
SELECT 'tracks' AS table_name, 'row_no' AS column_name, 1 AS position, 'bigint' AS data_type, count("row_no") AS non_null, count(*) - count("row_no") AS nulls FROM tracks
UNION ALL SELECT 'tracks' AS table_name, 'track_id' AS column_name, 2 AS position, 'string' AS data_type, count(CASE WHEN "track_id" NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 END) AS non_null, count(*) - count(CASE WHEN "track_id" NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 END) AS nulls FROM tracks
UNION ALL SELECT 'tracks' AS table_name, 'artists' AS column_name, 3 AS position, 'string' AS data_type, count(CASE WHEN "artists" NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 END) AS non_null, count(*) - count(CASE WHEN "artists" NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 END) AS nulls FROM tracks
UNION ALL SELECT 'tracks' AS table_name, 'album_name' AS column_name, 4 AS position, 'string' AS data_type, count(CASE WHEN "album_name" NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 END) AS non_null, count(*) - count(CASE WHEN "album_name" NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 END) AS nulls FROM tracks
UNION ALL SELECT 'tracks' AS table_name, 'track_name' AS column_name, 5 AS position, 'string' AS data_type, count(CASE WHEN "track_name" NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 END) AS non_null, count(*) - count(CASE WHEN "track_name" NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 END) AS nulls FROM tracks
UNION ALL SELECT 'tracks' AS table_name, 'popularity' AS column_name, 6 AS position, 'bigint' AS data_type, count("popularity") AS non_null, count(*) - count("popularity") AS nulls FROM tracks
UNION ALL SELECT 'tracks' AS table_name, 'duration_ms' AS column_name, 7 AS position, 'bigint' AS data_type, count("duration_ms") AS non_null, count(*) - count("duration_ms") AS nulls FROM tracks
UNION ALL SELECT 'tracks' AS table_name, 'explicit' AS column_name, 8 AS position, 'boolean' AS data_type, count("explicit") AS non_null, count(*) - count("explicit") AS nulls FROM tracks
UNION ALL SELECT 'tracks' AS table_name, 'danceability' AS column_name, 9 AS position, 'double' AS data_type, count(CASE WHEN CAST("danceability" AS VARCHAR) NOT IN ('nan', '-nan') THEN 1 END) AS non_null, count(*) - count(CASE WHEN CAST("danceability" AS VARCHAR) NOT IN ('nan', '-nan') THEN 1 END) AS nulls FROM tracks
UNION ALL SELECT 'tracks' AS table_name, 'energy' AS column_name, 10 AS position, 'double' AS data_type, count(CASE WHEN CAST("energy" AS VARCHAR) NOT IN ('nan', '-nan') THEN 1 END) AS non_null, count(*) - count(CASE WHEN CAST("energy" AS VARCHAR) NOT IN ('nan', '-nan') THEN 1 END) AS nulls FROM tracks
UNION ALL SELECT 'tracks' AS table_name, 'key' AS column_name, 11 AS position, 'int' AS data_type, count("key") AS non_null, count(*) - count("key") AS nulls FROM tracks
UNION ALL SELECT 'tracks' AS table_name, 'loudness' AS column_name, 12 AS position, 'double' AS data_type, count(CASE WHEN CAST("loudness" AS VARCHAR) NOT IN ('nan', '-nan') THEN 1 END) AS non_null, count(*) - count(CASE WHEN CAST("loudness" AS VARCHAR) NOT IN ('nan', '-nan') THEN 1 END) AS nulls FROM tracks
UNION ALL SELECT 'tracks' AS table_name, 'mode' AS column_name, 13 AS position, 'int' AS data_type, count("mode") AS non_null, count(*) - count("mode") AS nulls FROM tracks
UNION ALL SELECT 'tracks' AS table_name, 'speechiness' AS column_name, 14 AS position, 'double' AS data_type, count(CASE WHEN CAST("speechiness" AS VARCHAR) NOT IN ('nan', '-nan') THEN 1 END) AS non_null, count(*) - count(CASE WHEN CAST("speechiness" AS VARCHAR) NOT IN ('nan', '-nan') THEN 1 END) AS nulls FROM tracks
UNION ALL SELECT 'tracks' AS table_name, 'acousticness' AS column_name, 15 AS position, 'double' AS data_type, count(CASE WHEN CAST("acousticness" AS VARCHAR) NOT IN ('nan', '-nan') THEN 1 END) AS non_null, count(*) - count(CASE WHEN CAST("acousticness" AS VARCHAR) NOT IN ('nan', '-nan') THEN 1 END) AS nulls FROM tracks
UNION ALL SELECT 'tracks' AS table_name, 'instrumentalness' AS column_name, 16 AS position, 'double' AS data_type, count(CASE WHEN CAST("instrumentalness" AS VARCHAR) NOT IN ('nan', '-nan') THEN 1 END) AS non_null, count(*) - count(CASE WHEN CAST("instrumentalness" AS VARCHAR) NOT IN ('nan', '-nan') THEN 1 END) AS nulls FROM tracks
UNION ALL SELECT 'tracks' AS table_name, 'liveness' AS column_name, 17 AS position, 'double' AS data_type, count(CASE WHEN CAST("liveness" AS VARCHAR) NOT IN ('nan', '-nan') THEN 1 END) AS non_null, count(*) - count(CASE WHEN CAST("liveness" AS VARCHAR) NOT IN ('nan', '-nan') THEN 1 END) AS nulls FROM tracks
UNION ALL SELECT 'tracks' AS table_name, 'valence' AS column_name, 18 AS position, 'double' AS data_type, count(CASE WHEN CAST("valence" AS VARCHAR) NOT IN ('nan', '-nan') THEN 1 END) AS non_null, count(*) - count(CASE WHEN CAST("valence" AS VARCHAR) NOT IN ('nan', '-nan') THEN 1 END) AS nulls FROM tracks
UNION ALL SELECT 'tracks' AS table_name, 'tempo' AS column_name, 19 AS position, 'double' AS data_type, count(CASE WHEN CAST("tempo" AS VARCHAR) NOT IN ('nan', '-nan') THEN 1 END) AS non_null, count(*) - count(CASE WHEN CAST("tempo" AS VARCHAR) NOT IN ('nan', '-nan') THEN 1 END) AS nulls FROM tracks
UNION ALL SELECT 'tracks' AS table_name, 'time_signature' AS column_name, 20 AS position, 'int' AS data_type, count("time_signature") AS non_null, count(*) - count("time_signature") AS nulls FROM tracks
UNION ALL SELECT 'tracks' AS table_name, 'track_genre' AS column_name, 21 AS position, 'string' AS data_type, count(CASE WHEN "track_genre" NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 END) AS non_null, count(*) - count(CASE WHEN "track_genre" NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 END) AS nulls FROM tracks
UNION ALL SELECT 'nominations' AS table_name, 'year' AS column_name, 1 AS position, 'bigint' AS data_type, count("year") AS non_null, count(*) - count("year") AS nulls FROM nominations
UNION ALL SELECT 'nominations' AS table_name, 'title' AS column_name, 2 AS position, 'string' AS data_type, count(CASE WHEN "title" NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 END) AS non_null, count(*) - count(CASE WHEN "title" NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 END) AS nulls FROM nominations
UNION ALL SELECT 'nominations' AS table_name, 'published_at' AS column_name, 3 AS position, 'string' AS data_type, count(CASE WHEN "published_at" NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 END) AS non_null, count(*) - count(CASE WHEN "published_at" NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 END) AS nulls FROM nominations
UNION ALL SELECT 'nominations' AS table_name, 'updated_at' AS column_name, 4 AS position, 'string' AS data_type, count(CASE WHEN "updated_at" NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 END) AS non_null, count(*) - count(CASE WHEN "updated_at" NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 END) AS nulls FROM nominations
UNION ALL SELECT 'nominations' AS table_name, 'category' AS column_name, 5 AS position, 'string' AS data_type, count(CASE WHEN "category" NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 END) AS non_null, count(*) - count(CASE WHEN "category" NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 END) AS nulls FROM nominations
UNION ALL SELECT 'nominations' AS table_name, 'nominee' AS column_name, 6 AS position, 'string' AS data_type, count(CASE WHEN "nominee" NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 END) AS non_null, count(*) - count(CASE WHEN "nominee" NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 END) AS nulls FROM nominations
UNION ALL SELECT 'nominations' AS table_name, 'artist' AS column_name, 7 AS position, 'string' AS data_type, count(CASE WHEN "artist" NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 END) AS non_null, count(*) - count(CASE WHEN "artist" NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 END) AS nulls FROM nominations
UNION ALL SELECT 'nominations' AS table_name, 'workers' AS column_name, 8 AS position, 'string' AS data_type, count(CASE WHEN "workers" NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 END) AS non_null, count(*) - count(CASE WHEN "workers" NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 END) AS nulls FROM nominations
UNION ALL SELECT 'nominations' AS table_name, 'img' AS column_name, 9 AS position, 'string' AS data_type, count(CASE WHEN "img" NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 END) AS non_null, count(*) - count(CASE WHEN "img" NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 END) AS nulls FROM nominations
UNION ALL SELECT 'nominations' AS table_name, 'winner' AS column_name, 10 AS position, 'boolean' AS data_type, count("winner") AS non_null, count(*) - count("winner") AS nulls FROM nominations
UNION ALL SELECT 'search_pages' AS table_name, 'page_offset' AS column_name, 1 AS position, 'bigint' AS data_type, count("page_offset") AS non_null, count(*) - count("page_offset") AS nulls FROM search_pages
UNION ALL SELECT 'search_pages' AS table_name, 'status' AS column_name, 2 AS position, 'int' AS data_type, count("status") AS non_null, count(*) - count("status") AS nulls FROM search_pages
UNION ALL SELECT 'search_pages' AS table_name, 'fetched_at' AS column_name, 3 AS position, 'timestamp_ntz' AS data_type, count("fetched_at") AS non_null, count(*) - count("fetched_at") AS nulls FROM search_pages
UNION ALL SELECT 'search_pages' AS table_name, 'body' AS column_name, 4 AS position, 'string' AS data_type, count(CASE WHEN "body" NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 END) AS non_null, count(*) - count(CASE WHEN "body" NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 END) AS nulls FROM search_pages
UNION ALL SELECT 'artist_details' AS table_name, 'id' AS column_name, 1 AS position, 'string' AS data_type, count(CASE WHEN "id" NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 END) AS non_null, count(*) - count(CASE WHEN "id" NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 END) AS nulls FROM artist_details
UNION ALL SELECT 'artist_details' AS table_name, 'status' AS column_name, 2 AS position, 'int' AS data_type, count("status") AS non_null, count(*) - count("status") AS nulls FROM artist_details
UNION ALL SELECT 'artist_details' AS table_name, 'fetched_at' AS column_name, 3 AS position, 'timestamp_ntz' AS data_type, count("fetched_at") AS non_null, count(*) - count("fetched_at") AS nulls FROM artist_details
UNION ALL SELECT 'artist_details' AS table_name, 'body' AS column_name, 4 AS position, 'string' AS data_type, count(CASE WHEN "body" NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 END) AS non_null, count(*) - count(CASE WHEN "body" NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 END) AS nulls FROM artist_details
