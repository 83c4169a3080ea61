-- Whole-key and interior-only allele-depth rules per consensus record.
WITH r AS (
  SELECT source, line_no, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f
  FROM vcf_lines
  WHERE ends_with(source, '.extract_consensus.vcf') AND NOT starts_with(line, '#')
)
SELECT source, line_no, split_part(regexp_extract(source, '[^/]*$'), '.', 1) AS sample_id,
       list_has_any(string_split(f[9], ':'), ['AD', 'AO', 'AC']) AS has_depth,
       contains(f[9], ':AD:') OR contains(f[9], ':AO:') OR contains(f[9], ':AC:') AS has_depth_interior
FROM r WHERE len(f) >= 10
