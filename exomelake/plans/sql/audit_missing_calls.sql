-- Registered samples without a loaded call set: where the sample folder lies and what raw data awaits calling.
WITH ind AS (SELECT id, upper(trim(boid)) AS sample_id FROM individuals WHERE boid IS NOT NULL),
s AS (SELECT DISTINCT sample_id FROM ind),
with_calls AS (SELECT DISTINCT ind.sample_id FROM ind JOIN call_sets c ON c.individual_id = ind.id),
todo AS (SELECT sample_id FROM s WHERE sample_id NOT IN (SELECT sample_id FROM with_calls)),
folders AS (
  SELECT DISTINCT name AS sample_id, path,
         CASE WHEN starts_with(path, '/data/wes_a/') THEN '/data/wes_a'
              WHEN starts_with(path, '/data/wes_b/') THEN '/data/wes_b' END AS root
  FROM store_entries WHERE is_dir
),
loc AS (SELECT sample_id, count(DISTINCT root) AS n, min(root) AS r FROM folders WHERE root IS NOT NULL GROUP BY sample_id),
files AS (SELECT DISTINCT path, name FROM store_entries WHERE store = 'primary' AND NOT is_dir),
levels AS (
  SELECT f.sample_id,
         max(CASE WHEN ends_with(x.name, '.extract_consensus.vcf') THEN 3
                  WHEN ends_with(x.name, '.bam') THEN 2
                  WHEN regexp_matches(x.name, '\.(fastq|fq)(\.gz|\.bz2)?$') THEN 1 ELSE 0 END) AS lvl
  FROM folders f JOIN loc l ON l.sample_id = f.sample_id AND l.n = 1 AND f.root = l.r
  JOIN files x ON starts_with(x.path, f.path || '/')
  GROUP BY f.sample_id
),
audit AS (
  SELECT t.sample_id,
         CASE coalesce(l.n, 0) WHEN 0 THEN 'missing' WHEN 1 THEN 'found' ELSE 'ambiguous' END AS status,
         CASE WHEN l.n = 1 THEN l.r END AS root,
         CASE WHEN l.n = 1 THEN CASE coalesce(v.lvl, 0) WHEN 3 THEN 'vcf' WHEN 2 THEN 'bam' WHEN 1 THEN 'fastq' ELSE 'none' END END
           AS backlog
  FROM todo t LEFT JOIN loc l ON l.sample_id = t.sample_id LEFT JOIN levels v ON v.sample_id = t.sample_id
)
SELECT sample_id, status, root, backlog FROM audit
