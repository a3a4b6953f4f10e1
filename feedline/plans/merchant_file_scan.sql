-- App id and trimmed name of each merchant line, split at the first run of blanks.
SELECT CAST(regexp_extract(line, '^([^ \t]*)[ \t]+(.*)$', 1) AS INTEGER) AS appId,
       trim(regexp_extract(line, '^([^ \t]*)[ \t]+(.*)$', 2)) AS name
FROM landing_lines
WHERE path = 'mapping/merchant_app.txt' AND line_no > 1 AND trim(line) <> ''
