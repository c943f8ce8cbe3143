-- Cleaned text, header and section of each manifest line.
WITH l AS (SELECT manifest_path, line_no, regexp_replace(line, '\s', '', 'g') AS cleaned FROM session_manifests),
h AS (SELECT *, CASE WHEN regexp_matches(cleaned, '^"[^"]+"') THEN regexp_extract(cleaned, '^"([^"]+)"', 1) END AS header FROM l),
s AS (
  SELECT *, last_value(header IGNORE NULLS) OVER w AS section,
         last_value(CASE WHEN header IS NOT NULL THEN line_no END IGNORE NULLS) OVER w AS sec_line
  FROM h WINDOW w AS (PARTITION BY manifest_path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
kids AS (
  SELECT manifest_path, line_no, section AS parent, regexp_extract(cleaned, '^([^="]+)="([^"]*)"$', 1) AS label,
         regexp_extract(cleaned, '^([^="]+)="([^"]*)"$', 2) AS child, sec_line
  FROM s WHERE regexp_matches(cleaned, '^([^="]+)="([^"]*)"$') AND regexp_extract(cleaned, '^([^="]+)="([^"]*)"$', 2) <> ''
    AND section IS NOT NULL
),
man AS (
  SELECT manifest_path, line_no, parent, label, child FROM kids
  UNION ALL
  SELECT manifest_path, min(line_no), header, NULL, NULL FROM s
  WHERE header IS NOT NULL AND NOT EXISTS (SELECT 1 FROM kids k WHERE k.manifest_path = s.manifest_path AND k.parent = s.header)
  GROUP BY manifest_path, header
),
raw AS (
  SELECT path, regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\.[^.]*$', '') AS recording FROM scope_files
  WHERE lower(regexp_extract(path, '([^/]*)$', 1)) LIKE '%.nd2' AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '._')
    AND regexp_extract(path, '([^/]*)/[^/]*$', 1) <> 'blank'
)
SELECT manifest_path, line_no, cleaned, header, section FROM s
