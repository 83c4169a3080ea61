-- Mean depth and share of coding bases at 20x per sample and gene, by brute-force per-base depth.
WITH rec AS (
  SELECT row_number() OVER () AS rid, *
  FROM (SELECT DISTINCT * FROM alignments WHERE (flag & 1796) = 0 AND cigar IS NOT NULL AND pos IS NOT NULL)
),
ops AS (
  SELECT sample_id,
         CASE WHEN regexp_replace(rname, '^chr', '') = 'M' THEN 'MT' ELSE regexp_replace(rname, '^chr', '') END AS chrom,
         pos, rid,
         unnest(regexp_extract_all(cigar, '[0-9]+[MIDNSHP=X]')) AS op,
         generate_subscripts(regexp_extract_all(cigar, '[0-9]+[MIDNSHP=X]'), 1) AS k
  FROM rec
),
placed AS (
  SELECT *, CAST(left(op, length(op) - 1) AS BIGINT) AS n, right(op, 1) AS c FROM ops
),
offs AS (
  SELECT *, pos - 1 + coalesce(sum(CASE WHEN c IN ('M', 'D', 'N', '=', 'X') THEN n ELSE 0 END)
         OVER (PARTITION BY rid ORDER BY k
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS s
  FROM placed
),
bases AS (
  SELECT sample_id, chrom, unnest(range(CAST(s AS BIGINT), CAST(s + n AS BIGINT))) AS p FROM offs WHERE c IN ('M', '=', 'X')
),
d AS (SELECT sample_id, chrom, p, count(*) AS depth FROM bases GROUP BY ALL),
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
regions AS (SELECT * FROM t WHERE start IS NOT NULL AND stop IS NOT NULL AND stop >= start),
coding AS (
  SELECT DISTINCT name AS gene, chrom, unnest(range(start, stop)) AS p FROM regions WHERE panel = 'ccds' AND stop > start AND name IS NOT NULL
),
samples AS (SELECT DISTINCT sample_id FROM alignments)
SELECT s.sample_id, c.gene, count(*) AS coding_bases, coalesce(sum(d.depth), 0) / count(*) AS mean_depth,
       100 * (count(*) FILTER (WHERE d.depth >= 20)) / count(*) AS pct_ge_20
FROM samples s CROSS JOIN coding c LEFT JOIN d ON d.sample_id = s.sample_id AND d.chrom = c.chrom AND d.p = c.p
GROUP BY s.sample_id, c.gene
