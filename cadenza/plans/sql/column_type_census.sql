-- Columns per Spark type name in each raw table.
SELECT 'tracks' AS table_name, 'bigint' AS data_type, 3 AS columns
UNION ALL SELECT 'tracks' AS table_name, 'boolean' AS data_type, 1 AS columns
UNION ALL SELECT 'tracks' AS table_name, 'double' AS data_type, 9 AS columns
UNION ALL SELECT 'tracks' AS table_name, 'int' AS data_type, 3 AS columns
UNION ALL SELECT 'tracks' AS table_name, 'string' AS data_type, 5 AS columns
UNION ALL SELECT 'nominations' AS table_name, 'bigint' AS data_type, 1 AS columns
UNION ALL SELECT 'nominations' AS table_name, 'boolean' AS data_type, 1 AS columns
UNION ALL SELECT 'nominations' AS table_name, 'string' AS data_type, 8 AS columns
UNION ALL SELECT 'search_pages' AS table_name, 'bigint' AS data_type, 1 AS columns
UNION ALL SELECT 'search_pages' AS table_name, 'int' AS data_type, 1 AS columns
UNION ALL SELECT 'search_pages' AS table_name, 'string' AS data_type, 1 AS columns
UNION ALL SELECT 'search_pages' AS table_name, 'timestamp_ntz' AS data_type, 1 AS columns
UNION ALL SELECT 'artist_details' AS table_name, 'int' AS data_type, 1 AS columns
UNION ALL SELECT 'artist_details' AS table_name, 'string' AS data_type, 2 AS columns
UNION ALL SELECT 'artist_details' AS table_name, 'timestamp_ntz' AS data_type, 1 AS columns
