-- Distinct mapped alignment records whose reference span shares a base with an agilent region.
WITH a AS (SELECT DISTINCT * FROM alignments WHERE (flag & 4) = 0 AND cigar IS NOT NULL),
c AS (
  SELECT source, sample_id, qname, flag,
         CASE WHEN regexp_replace(rname, '^chr', '') = 'M' THEN 'MT' ELSE regexp_replace(rname, '^chr', '') END AS chrom,
         pos,
         list_sum(list_transform(list_filter(regexp_extract_all(cigar, '[0-9]+[MIDNSHP=X]'),
                                             lambda o: right(o, 1) IN ('M', 'D', 'N', '=', 'X')),
                                 lambda o: CAST(left(o, length(o) - 1) AS BIGINT))) AS span
  FROM a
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
SELECT source, sample_id, qname, flag, chrom, pos FROM c
WHERE EXISTS (SELECT 1 FROM regions g WHERE g.panel = 'agilent' AND g.stop > g.start AND g.chrom = c.chrom
              AND g.start < c.pos - 1 + c.span AND c.pos - 1 < g.stop)
