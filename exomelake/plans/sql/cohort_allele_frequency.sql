-- Cohort allele count, carriers and frequency per trimmed allele; samples without the allele count as reference.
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
),
g AS (
  SELECT *, CASE WHEN list_position(string_split(f[9], ':'), 'GT') IS NOT NULL
                 THEN string_split(f[10], ':')[list_position(string_split(f[9], ':'), 'GT')] END AS gt
  FROM n
),
cp AS (
  SELECT sample_id, chrom, pos, ref, alt,
         CASE WHEN gt IS NULL OR gt = '.' THEN 0
              ELSE len(list_filter(string_split(replace(gt, '|', '/'), '/'), lambda x: TRY_CAST(x AS BIGINT) = allele_index)) END AS copies
  FROM g
),
per AS (SELECT sample_id, chrom, pos, ref, alt, max(copies) AS copies FROM cp GROUP BY ALL),
cohort AS (
  SELECT count(DISTINCT split_part(regexp_extract(source, '[^/]*$'), '.', 1)) AS n
  FROM vcf_lines WHERE ends_with(source, '.extract_consensus.vcf')
)
SELECT chrom, pos, ref, alt, CAST(sum(copies) AS BIGINT) AS ac, CAST(2 * any_value(cohort.n) AS BIGINT) AS an,
       CAST(count(*) FILTER (WHERE copies > 0) AS BIGINT) AS carriers, sum(copies) / (2 * any_value(cohort.n)) AS af
FROM per CROSS JOIN cohort GROUP BY chrom, pos, ref, alt HAVING sum(copies) > 0
