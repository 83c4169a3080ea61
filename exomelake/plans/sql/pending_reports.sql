-- Coverage reports missing (or empty) under 'stats/' beside each primary pipeline BAM folder.
WITH bams AS (
  SELECT DISTINCT path, name FROM store_entries WHERE store = 'primary' AND NOT is_dir AND ends_with(name, '.bam')
),
cand AS (
  SELECT name, regexp_replace(path, '/[^/]*$', '') AS folder,
         unnest(regexp_extract_all(path, '/([^/]+)/wes/alignments/by_pipeline/', 1)) AS sample_id
  FROM bams
),
folders AS (SELECT DISTINCT sample_id, folder FROM cand WHERE starts_with(name, sample_id)),
reports AS (
  SELECT * FROM (VALUES ('ccds'), ('ensembl'), ('agilent'), ('agilent_v5'), ('agilent_v4'), ('hgmd'), ('ensembl_bedcov')) v(report)
),
expected AS (
  SELECT f.sample_id, f.folder, r.report,
         CASE WHEN r.report = 'ensembl_bedcov' THEN f.folder || '/stats/ensembl_' || f.sample_id || '.bedcov.csv'
              ELSE f.folder || '/stats/cov_' || r.report || '_' || f.sample_id || '_detail.txt' END AS report_path
  FROM folders f CROSS JOIN reports r
),
stored AS (SELECT DISTINCT path FROM store_entries WHERE store = 'primary' AND NOT is_dir AND size > 0)
SELECT sample_id, folder, report FROM expected e WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.path = e.report_path)
