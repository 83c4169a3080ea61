-- Exact median and 90th percentile of target-base depth per sample and panel (rank ceil(q * n)).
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
merged_in AS (SELECT panel, chrom, start, stop FROM regions WHERE stop > start),
m AS (
  SELECT *, max(stop) OVER (PARTITION BY panel, chrom ORDER BY start, stop
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM merged_in
),
runs AS (
  SELECT *, sum(CASE WHEN prev_end IS NOT NULL AND prev_end >= start THEN 0 ELSE 1 END)
         OVER (PARTITION BY panel, chrom ORDER BY start, stop ROWS UNBOUNDED PRECEDING) AS run
  FROM m
),
targets AS (
  SELECT panel, chrom, min(start) AS start, max(stop) AS stop, CAST(count(*) AS INTEGER) AS regions
  FROM runs GROUP BY panel, chrom, run
),
panels AS (SELECT * FROM (VALUES ('ccds'), ('ensembl'), ('agilent'), ('agilent_v5'), ('agilent_v4'), ('hgmd')) v(panel)),
size AS (SELECT panel, sum(stop - start) AS target_bases FROM targets GROUP BY panel),
tbases AS (SELECT panel, chrom, unnest(range(start, stop)) AS p FROM targets),
samples AS (SELECT DISTINCT sample_id FROM alignments),
per AS (
  SELECT s.sample_id, t.panel, coalesce(d.depth, 0) AS depth
  FROM samples s CROSS JOIN tbases t LEFT JOIN d ON d.sample_id = s.sample_id AND d.chrom = t.chrom AND d.p = t.p
),
agg AS (SELECT sample_id, panel, count(*) AS n, list_sort(list(depth)) AS depths FROM per GROUP BY ALL)
SELECT sample_id, panel,
       CAST(depths[CAST(greatest(ceil(0.5 * n), 1) AS BIGINT)] AS INTEGER) AS p50,
       CAST(depths[CAST(greatest(ceil(0.9 * n), 1) AS BIGINT)] AS INTEGER) AS p90
FROM agg
