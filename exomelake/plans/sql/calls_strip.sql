-- Consensus records cut to fixed columns, 'info', FORMAT and first sample.
WITH r AS (
  SELECT source, line_no, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f
  FROM vcf_lines
  WHERE ends_with(source, '.extract_consensus.vcf') AND NOT starts_with(line, '#')
)
SELECT split_part(regexp_extract(source, '[^/]*$'), '.', 1) AS sample_id, source, line_no,
       array_to_string(f[1:7], chr(9)) || chr(9) || 'info' || chr(9) || f[9] || chr(9) || f[10] AS line
FROM r WHERE len(f) >= 10
