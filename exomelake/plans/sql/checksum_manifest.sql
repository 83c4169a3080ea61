-- Digest of every data file: its valid sidecar digest, else the store's own digest, else none.
WITH f AS (
  SELECT store, path, any_value(name) AS name, any_value(content_md5) AS content_md5, any_value(body) AS body
  FROM store_entries WHERE NOT is_dir GROUP BY store, path
),
side AS (
  SELECT store,
         regexp_extract(path, '^(.*)/md5sums/[^/]*$', 1) || '/' || regexp_replace(name, '\.md5$', '') AS path,
         min(lower(left(trim(coalesce(body, ''), E' \t\r\n'), 32))) AS digest
  FROM f
  WHERE ends_with(name, '.md5') AND regexp_matches(path, '/md5sums/[^/]*$')
    AND regexp_full_match(lower(left(trim(coalesce(body, ''), E' \t\r\n'), 32)), '[0-9a-f]{32}')
  GROUP BY ALL
)
SELECT d.store, d.path, coalesce(s.digest, lower(d.content_md5)) AS md5,
       CASE WHEN s.digest IS NOT NULL THEN 'sidecar' WHEN d.content_md5 IS NOT NULL THEN 'computed' END AS origin
FROM f d LEFT JOIN side s USING (store, path)
WHERE NOT ends_with(d.name, '.md5')
