-- Mate and lane per chosen FASTQ file: two files pair by name order, more pair by _R1_/_R2_ in equal groups.
WITH f AS (
  SELECT DISTINCT store, path, name,
         string_split(regexp_replace(path, '/[^/]*$', ''), '/') AS folders
  FROM store_entries WHERE NOT is_dir
),
fc AS (
SELECT store, path,
       nullif(regexp_extract(path, '(^|/)(BO[0-9]{7})/wes(/|$)', 2), '') AS sample_id,
       CASE WHEN ends_with(name, '.md5') THEN 'md5'
            WHEN ends_with(name, '.bai') THEN 'bai'
            WHEN ends_with(name, '.bam') THEN 'bam'
            WHEN regexp_matches(name, '\.(fastq|fq)(\.gz|\.bz2)?$') THEN 'fastq'
            WHEN ends_with(name, '.extract_consensus.annotated.vcf') THEN 'annotated_vcf'
            WHEN ends_with(name, '.extract_consensus.vcf') THEN 'consensus_vcf'
            WHEN ends_with(name, '.vcf') THEN 'caller_vcf'
            WHEN folders[len(folders)] = 'stats' THEN 'report'
            ELSE 'other' END AS kind,
       CASE WHEN list_contains(folders, 'by_pipeline') OR list_contains(folders, 'called_by_pipeline') THEN 'pipeline'
            WHEN list_contains(folders, 'by_seq_center') THEN 'center' END AS producer,
       CASE WHEN ends_with(name, '.gz') THEN 'gz' WHEN ends_with(name, '.bz2') THEN 'bz2' END AS compression
FROM f
),
below AS (
  SELECT *, regexp_replace(path, '^(/data/wes_a|/data/wes_b|/Exome Archive)', '') AS rest FROM fc
  WHERE kind IN ('fastq', 'bam')
),
sel AS (
SELECT store, path, sample_id, kind, producer FROM below
WHERE NOT contains(lower(rest), 'archive')
  AND NOT list_bool_or(list_transform(string_split(regexp_replace(rest, '/[^/]*$', ''), '/'),
                                      lambda d: regexp_full_match(d, 'wes[0-9]{2}')))
),
pend AS (
  SELECT DISTINCT name AS sample_id FROM store_entries s0
  WHERE is_dir AND regexp_full_match(name, 'BO[0-9]{7}')
    AND NOT EXISTS (
      SELECT 1 FROM store_entries e
      WHERE NOT e.is_dir AND ends_with(e.name, '.bam') AND contains(e.path, '/' || s0.name || '/wes/alignments/by_pipeline/'))
),
exts AS (SELECT * FROM (VALUES (1, 'fastq'), (2, 'fastq.bz2'), (3, 'fastq.gz'), (4, 'fq'), (5, 'fq.bz2'), (6, 'fq.gz')) v(ext_rank, ext)),
cand AS (SELECT s.* FROM sel s JOIN pend p ON p.sample_id = s.sample_id),
fq AS (
  SELECT c.sample_id, c.store, c.path, min(x.ext_rank) AS ext_rank
  FROM cand c JOIN exts x ON ends_with(regexp_extract(c.path, '[^/]*$'), '.' || x.ext)
  WHERE c.kind = 'fastq' GROUP BY c.sample_id, c.store, c.path
),
fq_best AS (SELECT sample_id, store, min(ext_rank) AS r FROM fq GROUP BY sample_id, store),
lvl1 AS (
  SELECT fq.sample_id, 'primary_fastq' AS source_kind, fq.store, fq.path FROM fq JOIN fq_best b USING (sample_id, store)
  WHERE fq.store = 'primary' AND fq.ext_rank = b.r
),
lvl2 AS (
  SELECT fq.sample_id, 'archive_fastq' AS source_kind, fq.store, fq.path FROM fq JOIN fq_best b USING (sample_id, store)
  WHERE fq.store = 'archive' AND fq.ext_rank = b.r
),
pb AS (SELECT sample_id, count(*) AS n, min(path) AS path FROM cand WHERE kind = 'bam' AND store = 'primary' GROUP BY sample_id),
ab AS (
  SELECT sample_id, count(*) AS n, min(path) AS path FROM cand
  WHERE kind = 'bam' AND store = 'archive' AND producer = 'center' GROUP BY sample_id
),
lvl3 AS (SELECT sample_id, 'primary_bam' AS source_kind, 'primary' AS store, path FROM pb WHERE n = 1),
lvl4 AS (SELECT sample_id, 'archive_center_bam' AS source_kind, 'archive' AS store, path FROM ab WHERE n = 1),
levels AS (
  SELECT *, 1 AS lv FROM lvl1 UNION ALL SELECT *, 2 FROM lvl2 UNION ALL SELECT *, 3 FROM lvl3 UNION ALL SELECT *, 4 FROM lvl4
),
win AS (SELECT sample_id, min(lv) AS lv FROM levels GROUP BY sample_id),
chosen AS (
SELECT l.sample_id, l.source_kind, l.store, l.path FROM levels l JOIN win w ON w.sample_id = l.sample_id AND w.lv = l.lv
UNION ALL
SELECT p.sample_id, 'none', NULL, NULL FROM pend p WHERE p.sample_id NOT IN (SELECT sample_id FROM win)
),
files AS (
  SELECT sample_id, path, regexp_extract(path, '[^/]*$') AS name FROM chosen
  WHERE source_kind IN ('primary_fastq', 'archive_fastq')
),
g AS (
  SELECT *, CASE WHEN contains(name, '_R1_') AND NOT contains(name, '_R2_') THEN 1
                 WHEN contains(name, '_R2_') AND NOT contains(name, '_R1_') THEN 2 END AS grp
  FROM files
),
cnt AS (
  SELECT sample_id, count(*) AS n, count(*) FILTER (WHERE grp = 1) AS n1, count(*) FILTER (WHERE grp = 2) AS n2
  FROM g GROUP BY sample_id
),
x AS (
  SELECT g.*, c.n, c.n1, c.n2,
         row_number() OVER (PARTITION BY g.sample_id ORDER BY CAST(g.name AS BLOB), g.path) AS pr,
         row_number() OVER (PARTITION BY g.sample_id, g.grp ORDER BY CAST(g.name AS BLOB), g.path) AS lr
  FROM g JOIN cnt c ON c.sample_id = g.sample_id
)
SELECT sample_id, path,
       CAST(CASE WHEN n = 2 THEN pr WHEN n1 + n2 = n AND n1 = n2 THEN grp END AS INTEGER) AS mate,
       CAST(CASE WHEN n = 2 THEN 1 WHEN n1 + n2 = n AND n1 = n2 THEN lr END AS INTEGER) AS lane,
       CASE WHEN n = 2 OR (n1 + n2 = n AND n1 = n2) THEN 'ok' ELSE 'rejected' END AS status
FROM x
