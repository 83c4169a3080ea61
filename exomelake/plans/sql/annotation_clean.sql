-- INFO of every consensus record with each '(=)' replaced by '?'.
WITH r AS (
  SELECT source, line_no, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f
  FROM vcf_lines
  WHERE ends_with(source, '.extract_consensus.vcf') AND NOT starts_with(line, '#')
)
SELECT source, line_no, replace(f[8], '(=)', '?') AS info FROM r WHERE len(f) >= 10
