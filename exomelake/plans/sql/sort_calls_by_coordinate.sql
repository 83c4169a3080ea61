-- Per-sample rank of consensus records by contig (1-22, X, Y, MT, others by name), position, line.
WITH r AS (
  SELECT source, line_no, split_part(regexp_extract(source, '[^/]*$'), '.', 1) AS sample_id,
         string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f
  FROM vcf_lines
  WHERE ends_with(source, '.extract_consensus.vcf') AND NOT starts_with(line, '#')
),
c AS (
  SELECT source, line_no, sample_id, CASE WHEN regexp_replace(f[1], '^chr', '') = 'M' THEN 'MT' ELSE regexp_replace(f[1], '^chr', '') END AS chrom, TRY_CAST(f[2] AS BIGINT) AS pos
  FROM r WHERE len(f) >= 10
)
SELECT sample_id,
       row_number() OVER (PARTITION BY sample_id ORDER BY
         chrom IS NULL,
         CASE WHEN chrom IN ('1','2','3','4','5','6','7','8','9','10','11','12','13','14','15','16','17','18','19','20','21','22')
              THEN CAST(chrom AS INTEGER) WHEN chrom = 'X' THEN 23 WHEN chrom = 'Y' THEN 24 WHEN chrom = 'MT' THEN 25 ELSE 26 END,
         CAST(chrom AS BLOB), pos NULLS LAST, line_no, source) AS rank,
       chrom, pos, source, line_no
FROM c
