-- Primary root of each registered case folder '<root>/<year>/<case_no>': found, missing or ambiguous.
WITH s AS (
  SELECT DISTINCT upper(trim(boid)) AS b FROM individuals WHERE regexp_full_match(upper(trim(boid)), 'BO[0-9]{7}')
),
cases AS (SELECT DISTINCT '20' || substr(b, 3, 2) AS year, substr(b, 5, 3) AS case_no FROM s),
dirs AS (SELECT DISTINCT path FROM store_entries WHERE is_dir AND store = 'primary'),
roots AS (SELECT * FROM (VALUES ('/data/wes_a'), ('/data/wes_b')) v(root)),
hits AS (
  SELECT c.year, c.case_no, r.root
  FROM cases c CROSS JOIN roots r JOIN dirs d ON d.path = r.root || '/' || c.year || '/' || c.case_no
)
SELECT c.year, c.case_no,
       CASE count(h.root) WHEN 0 THEN 'missing' WHEN 1 THEN 'found' ELSE 'ambiguous' END AS status,
       CASE WHEN count(h.root) = 1 THEN min(h.root) END AS root,
       CAST(count(h.root) AS INTEGER) AS root_count
FROM cases c LEFT JOIN hits h ON h.year = c.year AND h.case_no = c.case_no
GROUP BY c.year, c.case_no
