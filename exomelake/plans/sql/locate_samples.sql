-- Primary root of each registered sample folder: found, missing or ambiguous.
WITH s AS (SELECT DISTINCT upper(trim(boid)) AS sample_id FROM individuals WHERE boid IS NOT NULL),
f AS (
  SELECT DISTINCT name AS sample_id,
         CASE WHEN starts_with(path, '/data/wes_a/') THEN '/data/wes_a'
              WHEN starts_with(path, '/data/wes_b/') THEN '/data/wes_b' END AS root
  FROM store_entries WHERE is_dir AND store = 'primary'
),
c AS (SELECT sample_id, count(DISTINCT root) AS n, min(root) AS r FROM f WHERE root IS NOT NULL GROUP BY sample_id)
SELECT s.sample_id,
       CASE coalesce(c.n, 0) WHEN 0 THEN 'missing' WHEN 1 THEN 'found' ELSE 'ambiguous' END AS status,
       CASE WHEN c.n = 1 THEN c.r END AS root,
       CAST(coalesce(c.n, 0) AS INTEGER) AS root_count
FROM s LEFT JOIN c USING (sample_id)
