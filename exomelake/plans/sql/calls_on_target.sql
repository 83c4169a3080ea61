-- Consensus records whose reference span [pos-1, pos-1+len(REF)) shares a base with an agilent region.
WITH r AS (
  SELECT source, line_no, split_part(regexp_extract(source, '[^/]*$'), '.', 1) AS sample_id,
         string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f
  FROM vcf_lines
  WHERE ends_with(source, '.extract_consensus.vcf') AND NOT starts_with(line, '#')
),
c AS (
  SELECT source, line_no, sample_id, CASE WHEN regexp_replace(f[1], '^chr', '') = 'M' THEN 'MT' ELSE regexp_replace(f[1], '^chr', '') END AS chrom, TRY_CAST(f[2] AS BIGINT) AS pos, length(f[4]) AS rlen
  FROM r WHERE len(f) >= 10
),
l AS (SELECT panel, line_no, regexp_replace(line, '\r$', '') AS line FROM bed_lines),
k AS (
  SELECT panel, line_no, string_split(line, chr(9)) AS f FROM l
  WHERE line <> '' AND NOT starts_with(line, 'track') AND NOT starts_with(line, 'browser') AND NOT starts_with(line, '#')
),
t AS (
  SELECT panel, line_no AS region_id,
         CASE WHEN regexp_replace(f[1], '^chr', '') = 'M' THEN 'MT' ELSE regexp_replace(f[1], '^chr', '') END AS chrom,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]{1,18}') THEN CAST(f[2] AS BIGINT) END AS start,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]{1,18}') THEN CAST(f[3] AS BIGINT) END AS stop,
         f[4] AS name
  FROM k
),
regions AS (SELECT * FROM t WHERE start IS NOT NULL AND stop IS NOT NULL AND stop >= start)
SELECT source, line_no, sample_id, chrom, pos FROM c
WHERE EXISTS (SELECT 1 FROM regions g WHERE g.panel = 'agilent' AND g.stop > g.start AND g.chrom = c.chrom
              AND g.start < c.pos - 1 + c.rlen AND c.pos - 1 < g.stop)
