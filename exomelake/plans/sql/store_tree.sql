-- Every entry and omitted folder, with what lies below each folder found by comparing paths.
WITH e AS (SELECT DISTINCT store, path, is_dir, size FROM store_entries),
up AS (
  SELECT store, path, unnest(range(2, len(string_split(path, '/')))) AS n,
         CASE WHEN starts_with(path, '/data/wes_a/') THEN '/data/wes_a/' WHEN starts_with(path, '/data/wes_b/') THEN '/data/wes_b/'
              WHEN starts_with(path, '/Exome Archive/') THEN '/Exome Archive/' END AS root
  FROM e
),
added AS (
  SELECT DISTINCT store, array_to_string(string_split(path, '/')[1:n], '/') AS path
  FROM up WHERE starts_with(array_to_string(string_split(path, '/')[1:n], '/'), root)
),
t AS (
  SELECT store, path, is_dir, true AS listed, CASE WHEN NOT is_dir THEN size END AS size FROM e
  UNION ALL
  SELECT a.store, a.path, true, false, NULL FROM added a WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.store = a.store AND e.path = a.path)
)
SELECT t.store, t.path, regexp_extract(t.path, '[^/]*$') AS name, t.is_dir, t.listed, t.size,
       CASE WHEN t.is_dir THEN (SELECT count(*) FROM e WHERE e.store = t.store AND NOT e.is_dir AND starts_with(e.path, t.path || '/')) END AS files,
       CASE WHEN t.is_dir THEN CAST(coalesce((SELECT sum(e.size) FROM e WHERE e.store = t.store AND NOT e.is_dir AND starts_with(e.path, t.path || '/')), 0) AS BIGINT) END AS bytes
FROM t
