-- Consensus files without a non-empty annotated sibling in the same store.
WITH f AS (SELECT DISTINCT store, path, name, size FROM store_entries WHERE NOT is_dir)
SELECT c.store, c.path, split_part(c.name, '.', 1) AS sample_id
FROM f c
WHERE ends_with(c.name, '.extract_consensus.vcf')
  AND NOT EXISTS (
    SELECT 1 FROM f a
    WHERE a.store = c.store AND a.size > 0
      AND a.path = left(c.path, length(c.path) - length('.extract_consensus.vcf')) || '.extract_consensus.annotated.vcf')
