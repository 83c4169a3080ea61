-- Sample folders with no pipeline BAM in either store.
WITH s AS (SELECT DISTINCT name AS sample_id FROM store_entries WHERE is_dir AND regexp_full_match(name, 'BO[0-9]{7}'))
SELECT sample_id FROM s
WHERE NOT EXISTS (
  SELECT 1 FROM store_entries e
  WHERE NOT e.is_dir AND ends_with(e.name, '.bam')
    AND contains(e.path, '/' || s.sample_id || '/wes/alignments/by_pipeline/'))
