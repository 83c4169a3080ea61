-- Genotype classes per sample with a consensus file.
WITH r AS (
  SELECT source, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f
  FROM vcf_lines WHERE ends_with(source, '.extract_consensus.vcf') AND NOT starts_with(line, '#')
),
g AS (
  SELECT split_part(regexp_extract(source, '[^/]*$'), '.', 1) AS sample_id,
         string_split(replace(
           CASE WHEN list_position(string_split(f[9], ':'), 'GT') IS NOT NULL
                THEN string_split(f[10], ':')[list_position(string_split(f[9], ':'), 'GT')] END, '|', '/'), '/') AS a
  FROM r WHERE len(f) >= 10
),
c AS (
  SELECT sample_id,
         CASE WHEN len(a) = 2 AND regexp_full_match(a[1], '[0-9]+') AND regexp_full_match(a[2], '[0-9]+')
              THEN CASE WHEN CAST(a[1] AS INT) = 0 AND CAST(a[2] AS INT) = 0 THEN 'hom_ref'
                        WHEN CAST(a[1] AS INT) = 0 OR CAST(a[2] AS INT) = 0 THEN 'het'
                        WHEN CAST(a[1] AS INT) = CAST(a[2] AS INT) THEN 'hom_alt' ELSE 'multi' END
              ELSE 'missing' END AS cls
  FROM g
),
s AS (
  SELECT DISTINCT split_part(regexp_extract(source, '[^/]*$'), '.', 1) AS sample_id
  FROM vcf_lines WHERE ends_with(source, '.extract_consensus.vcf')
)
SELECT s.sample_id, count(c.cls) AS records,
       count(*) FILTER (WHERE cls = 'het') AS het, count(*) FILTER (WHERE cls = 'hom_alt') AS hom_alt,
       count(*) FILTER (WHERE cls = 'multi') AS multi, count(*) FILTER (WHERE cls = 'hom_ref') AS hom_ref,
       count(*) FILTER (WHERE cls = 'missing') AS missing
FROM s LEFT JOIN c USING (sample_id) GROUP BY s.sample_id
