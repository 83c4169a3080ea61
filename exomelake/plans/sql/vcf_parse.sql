-- Typed VCF records, one row per record and sample column, sample names from the file's '#CHROM' line.
WITH l AS (SELECT source, line_no, regexp_replace(line, '\r$', '') AS line FROM vcf_lines),
hdr AS (
  SELECT source, arg_min(string_split(line, chr(9)), line_no) AS h FROM l WHERE starts_with(line, '#CHROM') GROUP BY source
),
rec AS (
  SELECT source, line_no, string_split(line, chr(9)) AS f FROM l WHERE NOT starts_with(line, '#')
),
ok AS (
  SELECT *, CAST(f[2] AS BIGINT) AS pos FROM rec
  WHERE len(f) >= 8 AND regexp_full_match(f[2], '[0-9]+') AND TRY_CAST(f[2] AS BIGINT) > 0
),
cols AS (
  SELECT o.*, h.h,
         CASE WHEN len(o.f) >= 10 THEN generate_series(0, len(o.f) - 10) ELSE [NULL] END AS idxs
  FROM ok o LEFT JOIN hdr h USING (source)
),
x AS (SELECT source, line_no, f, pos, h, unnest(idxs) AS sample_index FROM cols)
SELECT source, line_no, CAST(sample_index AS INTEGER) AS sample_index,
       h[sample_index + 10] AS sample_name,
       CASE WHEN regexp_replace(f[1], '^chr', '') = 'M' THEN 'MT' ELSE regexp_replace(f[1], '^chr', '') END AS chrom,
       pos,
       nullif(f[3], '.') AS id, f[4] AS ref, string_split(f[5], ',') AS alts,
       CASE WHEN f[6] = '.' THEN NULL ELSE TRY_CAST(f[6] AS DOUBLE) END AS qual,
       nullif(f[7], '.') AS filter, nullif(f[8], '.') AS info,
       CASE WHEN sample_index IS NOT NULL THEN f[9] END AS format,
       f[sample_index + 10] AS sample_value
FROM x
