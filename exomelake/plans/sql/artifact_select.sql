-- Current read and alignment files: no archive placeholders below the store root, no 'wesNN' run folders.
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
)
SELECT store, path, sample_id, kind, producer FROM below
WHERE NOT contains(lower(rest), 'archive')
  AND NOT list_bool_or(list_transform(string_split(regexp_replace(rest, '/[^/]*$', ''), '/'),
                                      lambda d: regexp_full_match(d, 'wes[0-9]{2}')))
