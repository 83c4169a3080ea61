-- Exactly one annotated call file per sample and store: found, empty, missing or ambiguous.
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
sizes AS (SELECT DISTINCT store, path, size FROM store_entries WHERE NOT is_dir),
samples AS (SELECT DISTINCT sample_id FROM fc WHERE sample_id IS NOT NULL),
stores AS (SELECT * FROM (VALUES ('primary'), ('archive')) v(store)),
cand AS (
  SELECT fc.sample_id, fc.store, count(*) AS n, min(fc.path) AS p, max(coalesce(z.size, 0)) AS sz
  FROM fc JOIN sizes z ON z.store = fc.store AND z.path = fc.path
  WHERE fc.kind = 'annotated_vcf' AND fc.sample_id IS NOT NULL GROUP BY fc.sample_id, fc.store
)
SELECT s.sample_id, st.store,
       CASE WHEN coalesce(c.n, 0) = 0 THEN 'missing' WHEN c.n > 1 THEN 'ambiguous'
            WHEN c.sz > 0 THEN 'found' ELSE 'empty' END AS status,
       CASE WHEN c.n = 1 THEN c.p END AS path,
       CAST(coalesce(c.n, 0) AS INTEGER) AS candidates
FROM samples s CROSS JOIN stores st LEFT JOIN cand c ON c.sample_id = s.sample_id AND c.store = st.store
