-- One row per consensus record and ALT allele; REF and ALT lose their common last bases, then their
-- common first bases (moving pos), each keeping at least one base.
WITH r AS (
  SELECT source, line_no, split_part(regexp_extract(source, '[^/]*$'), '.', 1) AS sample_id,
         string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f
  FROM vcf_lines
  WHERE ends_with(source, '.extract_consensus.vcf') AND NOT starts_with(line, '#')
),
a AS (
  SELECT *, f[1] AS chrom0, TRY_CAST(f[2] AS BIGINT) AS pos0, f[4] AS ref0,
         unnest(string_split(f[5], ',')) AS alt0, generate_subscripts(string_split(f[5], ','), 1) AS allele_index
  FROM r WHERE len(f) >= 10
),
s AS (
  SELECT *, coalesce(list_max(list_filter(range(0, least(length(ref0), length(alt0))),
                                          lambda k: right(ref0, k::INT) = right(alt0, k::INT))), 0) AS ks
  FROM a WHERE alt0 NOT IN ('.', '*')
),
t AS (SELECT *, left(ref0, (length(ref0) - ks)::INT) AS ref1, left(alt0, (length(alt0) - ks)::INT) AS alt1 FROM s),
p AS (
  SELECT *, coalesce(list_max(list_filter(range(0, least(length(ref1), length(alt1))),
                                          lambda j: left(ref1, j::INT) = left(alt1, j::INT))), 0) AS js
  FROM t
),
n AS (
  SELECT *, CASE WHEN regexp_replace(chrom0, '^chr', '') = 'M' THEN 'MT' ELSE regexp_replace(chrom0, '^chr', '') END AS chrom,
         pos0 + js AS pos, substr(ref1, (js + 1)::INT) AS ref, substr(alt1, (js + 1)::INT) AS alt
  FROM p
)
SELECT source, line_no, CAST(allele_index AS INTEGER) AS allele_index, sample_id, chrom, pos, ref, alt FROM n
