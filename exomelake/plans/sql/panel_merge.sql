-- Disjoint target runs per panel: regions merged when they overlap or touch (gaps and islands).
WITH l AS (SELECT panel, line_no, regexp_replace(line, '\r$', '') AS line FROM bed_lines),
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
)
SELECT panel, chrom, start, stop, regions FROM targets
