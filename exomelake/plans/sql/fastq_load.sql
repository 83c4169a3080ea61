-- FASTQ records: four consecutive lines per read in line order, with validity.
WITH l AS (
  SELECT source, regexp_replace(line, '\r$', '') AS line,
         row_number() OVER (PARTITION BY source ORDER BY line_no) AS n
  FROM fastq_lines
),
g AS (
  SELECT source, (n - 1) // 4 + 1 AS ordinal, count(*) AS k,
         max(CASE WHEN (n - 1) % 4 = 0 THEN line END) AS l1,
         max(CASE WHEN (n - 1) % 4 = 1 THEN line END) AS l2,
         max(CASE WHEN (n - 1) % 4 = 2 THEN line END) AS l3,
         max(CASE WHEN (n - 1) % 4 = 3 THEN line END) AS l4
  FROM l GROUP BY source, (n - 1) // 4 + 1
)
SELECT source, CAST(ordinal AS BIGINT) AS ordinal,
       regexp_replace(regexp_extract(regexp_replace(l1, '^@', ''), '^[^\s]*'), '/[12]$', '') AS read_name,
       l2 AS bases, l4 AS quals,
       coalesce(k = 4 AND starts_with(l1, '@') AND starts_with(l3, '+') AND length(l2) = length(l4), false) AS valid
FROM g
