-- Count, mean, extremes and interpolated quartiles of publication and update instants (UTC),
-- computed on epoch microseconds and truncated to whole microseconds.
WITH nt AS (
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
ts AS (SELECT
    "year",
    "title",
    CAST("published_at" AS TIMESTAMPTZ) AS "published_at",
    CAST("updated_at" AS TIMESTAMPTZ) AS "updated_at",
    "category",
    "nominee",
    "artist",
    "workers",
    "img",
    "winner"
  FROM nt),
tn AS (SELECT * FROM ts WHERE "year" IS NOT NULL AND "title" IS NOT NULL AND "published_at" IS NOT NULL AND "updated_at" IS NOT NULL AND "category" IS NOT NULL AND "nominee" IS NOT NULL AND "artist" IS NOT NULL AND "workers" IS NOT NULL AND "img" IS NOT NULL AND "winner" IS NOT NULL),
l AS (SELECT 'published_at' AS column_name, epoch_us(published_at) AS us FROM tn UNION ALL SELECT 'updated_at', epoch_us(updated_at) FROM tn),
s AS (SELECT column_name, count(us) AS count, sum(CAST(us AS HUGEINT)) AS sm, min(us) AS mn, quantile_cont(CAST(us AS DOUBLE), 0.25) AS p25,
  quantile_cont(CAST(us AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(us AS DOUBLE), 0.75) AS p75, max(us) AS mx FROM l GROUP BY column_name)
SELECT column_name, count,
  to_timestamp(0) + to_microseconds(CAST(sm // count AS BIGINT)) AS mean,
  to_timestamp(0) + to_microseconds(mn) AS min,
  to_timestamp(0) + to_microseconds(CAST(trunc(p25) AS BIGINT)) AS p25,
  to_timestamp(0) + to_microseconds(CAST(trunc(p50) AS BIGINT)) AS p50,
  to_timestamp(0) + to_microseconds(CAST(trunc(p75) AS BIGINT)) AS p75,
  to_timestamp(0) + to_microseconds(mx) AS max
FROM s
