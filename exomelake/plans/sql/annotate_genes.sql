-- Region class and genes of each consensus call by direct overlap with transcript features.
WITH calls AS (
  SELECT source, line_no,
         CASE WHEN regexp_replace(f[1], '^chr', '') = 'M' THEN 'MT' ELSE regexp_replace(f[1], '^chr', '') END AS chrom,
         CAST(f[2] AS BIGINT) - 1 AS s,
         CAST(f[2] AS BIGINT) - 1 + length(f[4]) AS e
  FROM (SELECT source, line_no, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f
        FROM vcf_lines WHERE ends_with(source, '.extract_consensus.vcf') AND NOT starts_with(line, '#'))
  WHERE len(f) >= 10 AND regexp_full_match(f[2], '[+-]?[0-9]{1,18}')
),
tx AS (
  SELECT DISTINCT transcript_id, gene,
         CASE WHEN regexp_replace(chrom, '^chr', '') = 'M' THEN 'MT' ELSE regexp_replace(chrom, '^chr', '') END AS chrom,
         strand, tx_start, tx_end, cds_start, cds_end, exon_starts, exon_ends
  FROM gene_models
),
ex AS (
  SELECT *, unnest(exon_starts) AS es, unnest(exon_ends) AS ee, generate_subscripts(exon_starts, 1) AS k,
         len(exon_starts) AS n
  FROM tx
),
feat AS (
  SELECT gene, chrom, 1 AS r, greatest(es, cds_start) AS fs, least(ee, cds_end) AS fe FROM ex WHERE cds_start < cds_end
  UNION ALL SELECT gene, chrom, 3, es, ee FROM ex WHERE cds_start = cds_end
  UNION ALL SELECT gene, chrom, CASE WHEN strand = '+' THEN 4 ELSE 5 END, es, least(ee, cds_start) FROM ex WHERE cds_start < cds_end
  UNION ALL SELECT gene, chrom, CASE WHEN strand = '+' THEN 5 ELSE 4 END, greatest(es, cds_end), ee FROM ex WHERE cds_start < cds_end
  UNION ALL SELECT gene, chrom, 2, es - 2, es FROM ex WHERE k > 1
  UNION ALL SELECT gene, chrom, 2, ee, ee + 2 FROM ex WHERE k < n
  UNION ALL SELECT gene, chrom, 6, tx_start, tx_end FROM tx
  UNION ALL SELECT gene, chrom, CASE WHEN strand = '+' THEN 7 ELSE 8 END, greatest(tx_start - 1000, 0), tx_start FROM tx
  UNION ALL SELECT gene, chrom, CASE WHEN strand = '+' THEN 8 ELSE 7 END, tx_end, tx_end + 1000 FROM tx
),
hits AS (
  SELECT c.source, c.line_no, f.r, f.gene
  FROM calls c JOIN feat f ON c.chrom = f.chrom AND f.fs < f.fe AND c.s < f.fe AND f.fs < c.e
),
best AS (SELECT source, line_no, min(r) AS r FROM hits GROUP BY ALL),
classed AS (
  SELECT b.source, b.line_no,
         (['exonic', 'splicing', 'ncRNA', 'UTR5', 'UTR3', 'intronic', 'upstream', 'downstream'])[b.r] AS region_class,
         list_sort(list_distinct(list(h.gene))) AS gene
  FROM best b JOIN hits h ON b.source = h.source AND b.line_no = h.line_no AND b.r = h.r
  GROUP BY b.source, b.line_no, b.r
),
inter AS (SELECT c.* FROM calls c ANTI JOIN best b ON c.source = b.source AND c.line_no = b.line_no),
prev AS (
  SELECT i.source, i.line_no, max(t.tx_end) AS p FROM inter i JOIN tx t ON t.chrom = i.chrom AND t.tx_end <= i.s GROUP BY ALL
),
nxt AS (
  SELECT i.source, i.line_no, min(t.tx_start) AS p FROM inter i JOIN tx t ON t.chrom = i.chrom AND t.tx_start >= i.e GROUP BY ALL
),
flank AS (
  SELECT source, line_no, list_sort(list_distinct(list(gene))) AS gene FROM (
    SELECT p.source, p.line_no, t.gene FROM prev p JOIN inter i USING (source, line_no)
      JOIN tx t ON t.chrom = i.chrom AND t.tx_end = p.p
    UNION ALL
    SELECT n.source, n.line_no, t.gene FROM nxt n JOIN inter i USING (source, line_no)
      JOIN tx t ON t.chrom = i.chrom AND t.tx_start = n.p
  ) GROUP BY ALL
)
SELECT source, line_no, region_class, gene FROM classed
UNION ALL
SELECT i.source, i.line_no, 'intergenic', coalesce(f.gene, []::VARCHAR[]) FROM inter i LEFT JOIN flank f USING (source, line_no)
