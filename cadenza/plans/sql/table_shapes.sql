-- Row and column counts of each raw table.
SELECT 'tracks' AS table_name, count(*) AS rows, 21 AS columns FROM tracks
UNION ALL SELECT 'nominations', count(*), 10 FROM nominations
UNION ALL SELECT 'search_pages', count(*), 4 FROM search_pages
UNION ALL SELECT 'artist_details', count(*), 4 FROM artist_details
