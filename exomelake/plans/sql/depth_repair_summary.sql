-- Consensus records per sample and depth status (present, repaired, unresolved) after depth repair.
WITH r AS (
  SELECT source, line_no, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f,
         regexp_extract(source, '^(.*)/[^/]*$', 1) AS folder,
         regexp_extract(source, '[^/]*$') AS fname
  FROM vcf_lines WHERE NOT starts_with(line, '#')
),
t AS (
  SELECT *, CASE WHEN regexp_replace(f[1], '^chr', '') = 'M' THEN 'MT' ELSE regexp_replace(f[1], '^chr', '') END AS chrom,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]{1,18}') THEN CAST(f[2] AS BIGINT) END AS pos
  FROM r WHERE len(f) >= 10
),
cons AS (
  SELECT *, list_has_any(string_split(f[9], ':'), ['AD', 'AO', 'AC']) AS has_depth
  FROM t WHERE ends_with(source, '.extract_consensus.vcf')
),
don AS (
  SELECT * FROM t
  WHERE ends_with(fname, '.vcf') AND NOT contains(fname, 'extract')
    AND f[9] <> '' AND f[10] <> '' AND list_contains(string_split(f[9], ':'), 'AD') AND pos IS NOT NULL
),
best AS (
  SELECT c.source, c.line_no, arg_min(d.f, (d.source, d.line_no)) AS df, min(d.source) AS dsrc
  FROM cons c JOIN don d ON c.folder = d.folder AND c.chrom = d.chrom AND c.pos = d.pos
  WHERE NOT c.has_depth
  GROUP BY c.source, c.line_no
),
rep AS (
SELECT split_part(c.fname, '.', 1) AS sample_id, c.source, c.line_no, c.chrom, c.pos,
       CASE WHEN b.dsrc IS NOT NULL THEN b.df[4] ELSE c.f[4] END AS ref,
       CASE WHEN b.dsrc IS NOT NULL THEN b.df[5] ELSE c.f[5] END AS alt,
       CASE WHEN b.dsrc IS NOT NULL THEN b.df[9] ELSE c.f[9] END AS format,
       CASE WHEN b.dsrc IS NOT NULL THEN b.df[10] ELSE c.f[10] END AS sample_value,
       CASE WHEN c.has_depth THEN 'present' WHEN b.dsrc IS NOT NULL THEN 'repaired' ELSE 'unresolved' END AS depth_status,
       b.dsrc AS donor_source,
       coalesce(b.dsrc IS NOT NULL AND (b.df[4] IS DISTINCT FROM c.f[4] OR b.df[5] IS DISTINCT FROM c.f[5]), false)
         AS alleles_changed
FROM cons c LEFT JOIN best b USING (source, line_no)
)
SELECT sample_id, depth_status, count(*) AS calls FROM rep GROUP BY sample_id, depth_status
