-- Per-sample alignment summary: primary records, mapped, duplicate and on-target shares, lower median insert size.
WITH c AS (SELECT DISTINCT * FROM alignments WHERE (flag & 1) <> 0 AND (flag & 2316) = 0),
pairs AS (
  SELECT sample_id, qname FROM c GROUP BY sample_id, qname
  HAVING count(*) FILTER (WHERE (flag & 64) <> 0) = 1 AND count(*) FILTER (WHERE (flag & 128) <> 0) = 1
),
mates AS (
  SELECT c.sample_id, c.qname, regexp_replace(c.rname, '^chr', '') AS chrom, (c.flag & 16) <> 0 AS rev,
         CASE WHEN (c.flag & 16) = 0
              THEN c.pos - coalesce(TRY_CAST(regexp_extract(c.cigar, '^([0-9]+)S', 1) AS BIGINT), 0)
              ELSE c.pos - 1
                   + coalesce(list_sum(list_transform(
                       list_filter(regexp_extract_all(c.cigar, '[0-9]+[MIDNSHP=X]'), lambda o: right(o, 1) IN ('M', 'D', 'N', '=', 'X')),
                       lambda o: CAST(left(o, length(o) - 1) AS BIGINT))), 0)
                   + coalesce(TRY_CAST(regexp_extract(c.cigar, '([0-9]+)S$', 1) AS BIGINT), 0) END AS five,
         coalesce(list_sum(list_filter(list_transform(string_split(coalesce(c.qual, ''), ''), lambda ch: ascii(ch) - 33),
                                       lambda q: q >= 15)), 0) AS q
  FROM c JOIN pairs p ON p.sample_id = c.sample_id AND p.qname = c.qname
  WHERE (c.flag & 64) <> 0 OR (c.flag & 128) <> 0
),
sig AS (
  SELECT sample_id, qname,
         min(chrom || ':' || five || ':' || rev) || '|' || max(chrom || ':' || five || ':' || rev) AS signature,
         sum(q) AS score
  FROM mates GROUP BY sample_id, qname
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sample_id, signature ORDER BY score DESC, qname) AS r FROM sig
),
dups AS (
SELECT sample_id, qname, r > 1 AS duplicate FROM ranked
),
ra AS (SELECT DISTINCT * FROM alignments WHERE (flag & 4) = 0 AND cigar IS NOT NULL),
rc AS (
  SELECT source, sample_id, qname, flag,
         CASE WHEN regexp_replace(rname, '^chr', '') = 'M' THEN 'MT' ELSE regexp_replace(rname, '^chr', '') END AS chrom,
         pos,
         list_sum(list_transform(list_filter(regexp_extract_all(cigar, '[0-9]+[MIDNSHP=X]'),
                                             lambda o: right(o, 1) IN ('M', 'D', 'N', '=', 'X')),
                                 lambda o: CAST(left(o, length(o) - 1) AS BIGINT))) AS span
  FROM ra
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
regions AS (SELECT * FROM t WHERE start IS NOT NULL AND stop IS NOT NULL AND stop >= start),
on_target AS (
SELECT source, sample_id, qname, flag, chrom, pos FROM rc c
WHERE EXISTS (SELECT 1 FROM regions g WHERE g.panel = 'agilent' AND g.stop > g.start AND g.chrom = c.chrom
              AND g.start < c.pos - 1 + c.span AND c.pos - 1 < g.stop)
),
prim AS (SELECT DISTINCT * FROM alignments WHERE (flag & 2304) = 0),
samples AS (SELECT DISTINCT sample_id FROM alignments),
counts AS (
  SELECT sample_id, count(*) AS records, count(*) FILTER (WHERE (flag & 4) = 0) AS mapped,
         list_sort(list(abs(tlen)) FILTER (WHERE (flag & 4) = 0 AND (flag & 64) <> 0 AND (flag & 2) <> 0 AND tlen <> 0)) AS ins
  FROM prim GROUP BY sample_id
),
dup_share AS (SELECT sample_id, count(*) AS n, count(*) FILTER (WHERE duplicate) AS d FROM dups GROUP BY sample_id),
on_prim AS (
  SELECT o.sample_id, count(*) AS n FROM on_target o WHERE (o.flag & 2304) = 0 GROUP BY o.sample_id
)
SELECT s.sample_id, CAST(coalesce(c.records, 0) AS BIGINT) AS records, CAST(coalesce(c.mapped, 0) AS BIGINT) AS mapped,
       CASE WHEN c.records > 0 THEN 100.0 * c.mapped / c.records END AS pct_mapped,
       CASE WHEN ds.n > 0 THEN 100.0 * ds.d / ds.n END AS pct_duplicate,
       CASE WHEN c.mapped > 0 THEN 100.0 * coalesce(op.n, 0) / c.mapped END AS pct_on_target,
       CAST(CASE WHEN len(c.ins) > 0 THEN c.ins[CAST(ceil(len(c.ins) / 2) AS BIGINT)] END AS BIGINT) AS median_insert
FROM samples s LEFT JOIN counts c USING (sample_id) LEFT JOIN dup_share ds USING (sample_id) LEFT JOIN on_prim op USING (sample_id)
