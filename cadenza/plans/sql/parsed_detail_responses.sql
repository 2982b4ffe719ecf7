-- Typed fields of every counted detail response; NULL where a key is absent or null.
WITH cd AS (SELECT id, fetched_at, body FROM artist_details WHERE status = 200 AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT')
SELECT id, fetched_at, body->>'$.id' AS artist_id, body->>'$.name' AS name, body->>'$."sort-name"' AS sort_name,
  body->>'$.type' AS type, body->>'$.country' AS country, body->>'$."begin-area".name' AS begin_area,
  body->>'$."life-span".begin' AS begin_date, body->>'$."life-span".end' AS end_date,
  coalesce(list_transform(json_extract(body, '$.genres[*]'), lambda e: e->>'$.name'), []::VARCHAR[]) AS genre_names,
  coalesce(list_transform(json_extract(body, '$.tags[*]'), lambda e: e->>'$.name'), []::VARCHAR[]) AS tag_names,
  coalesce(list_transform(json_extract(body, '$."release-groups"[*]'), lambda e: e->>'$.title'), []::VARCHAR[]) AS release_group_titles
FROM cd
