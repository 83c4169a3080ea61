-- Share of each caller file's records whose FORMAT names AD, AO or DP.
WITH v AS (
  SELECT source, regexp_extract(source, '[^/]*$') AS name, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f, starts_with(line, '#') AS head
  FROM vcf_lines
),
d AS (SELECT *, NOT head AND len(f) >= 10 AS rec FROM v WHERE ends_with(name, '.vcf') AND NOT contains(name, 'extract')),
k AS (SELECT *, CASE WHEN f[9] <> '' AND f[10] <> '' THEN string_split(f[9], ':') ELSE [] END AS keys FROM d)
SELECT source, any_value(split_part(name, '.', 1)) AS sample_id,
       any_value(CASE WHEN len(string_split(name, '.')) > 2 THEN string_split(name, '.')[-2] END) AS caller,
       count(*) FILTER (WHERE rec) AS records,
       100 * (count(*) FILTER (WHERE rec AND list_contains(keys, 'AD'))) / nullif(count(*) FILTER (WHERE rec), 0) AS pct_ad,
       100 * (count(*) FILTER (WHERE rec AND list_contains(keys, 'AO'))) / nullif(count(*) FILTER (WHERE rec), 0) AS pct_ao,
       100 * (count(*) FILTER (WHERE rec AND list_contains(keys, 'DP'))) / nullif(count(*) FILTER (WHERE rec), 0) AS pct_dp
FROM k GROUP BY source
