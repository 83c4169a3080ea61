-- Shared and caller-only alleles per sample and caller pair, over distinct trimmed alleles of the caller files.
WITH r AS (
  SELECT source, line_no,
         regexp_extract(regexp_extract(source, '[^/]*$'), '^(.+)\.0_bwamem\.(fb|hc|mp)\.vcf$', 1) AS sample_id,
         regexp_extract(regexp_extract(source, '[^/]*$'), '^(.+)\.0_bwamem\.(fb|hc|mp)\.vcf$', 2) AS caller,
         string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f
  FROM vcf_lines
  WHERE regexp_matches(regexp_extract(source, '[^/]*$'), '^(.+)\.0_bwamem\.(fb|hc|mp)\.vcf$') AND NOT starts_with(line, '#')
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
al AS (SELECT DISTINCT sample_id, caller, chrom, pos, ref, alt FROM n),
samples AS (
  SELECT DISTINCT regexp_extract(regexp_extract(source, '[^/]*$'), '^(.+)\.0_bwamem\.(fb|hc|mp)\.vcf$', 1) AS sample_id
  FROM vcf_lines WHERE regexp_matches(regexp_extract(source, '[^/]*$'), '^(.+)\.0_bwamem\.(fb|hc|mp)\.vcf$')
),
pairs AS (SELECT * FROM (VALUES ('fb', 'hc'), ('fb', 'mp'), ('hc', 'mp')) v(caller_a, caller_b)),
c AS (
  SELECT s.sample_id, pr.caller_a, pr.caller_b,
         (SELECT count(*) FROM al x JOIN al y USING (sample_id, chrom, pos, ref, alt)
           WHERE x.sample_id = s.sample_id AND x.caller = pr.caller_a AND y.caller = pr.caller_b) AS n_both,
         (SELECT count(*) FROM al x WHERE x.sample_id = s.sample_id AND x.caller = pr.caller_a) AS n_a,
         (SELECT count(*) FROM al y WHERE y.sample_id = s.sample_id AND y.caller = pr.caller_b) AS n_b
  FROM samples s CROSS JOIN pairs pr
)
SELECT sample_id, caller_a, caller_b, n_both AS "both", n_a - n_both AS only_a, n_b - n_both AS only_b,
       CASE WHEN n_a + n_b - n_both > 0 THEN n_both / (n_a + n_b - n_both) END AS jaccard
FROM c
