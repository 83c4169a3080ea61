-- Copy direction, agreement or conflict per path below the store roots.
WITH f AS (
  SELECT DISTINCT ON (store, path) store, path, size, lower(content_md5) AS md5,
         CASE WHEN starts_with(path, '/data/wes_a/') THEN substr(path, length('/data/wes_a/') + 1)
              WHEN starts_with(path, '/data/wes_b/') THEN substr(path, length('/data/wes_b/') + 1)
              WHEN starts_with(path, '/Exome Archive/') THEN substr(path, length('/Exome Archive/') + 1)
              ELSE path END AS rel_path
  FROM store_entries WHERE NOT is_dir
),
g AS (
  SELECT rel_path,
         count(*) FILTER (WHERE store = 'primary') AS np, count(*) FILTER (WHERE store = 'archive') AS na,
         max(size) FILTER (WHERE store = 'primary') AS ps, max(size) FILTER (WHERE store = 'archive') AS as_,
         max(md5) FILTER (WHERE store = 'primary') AS pm, max(md5) FILTER (WHERE store = 'archive') AS am
  FROM f GROUP BY rel_path
)
SELECT rel_path,
       CASE WHEN na = 0 AND np = 1 THEN 'to_archive'
            WHEN np = 0 THEN 'to_primary'
            WHEN np = 1 AND na = 1 AND ps = as_ AND pm = am THEN 'same'
            ELSE 'conflict' END AS action
FROM g
