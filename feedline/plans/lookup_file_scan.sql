-- Distinct (code, label) of the gender lookup file: split at the first tab, header dropped.
SELECT DISTINCT CAST(trim(split_part(line, chr(9), 1)) AS INTEGER) AS code,
       substr(line, strpos(line, chr(9)) + 1) AS label
FROM landing_lines
WHERE path = 'mapping/gender.tsv' AND line_no > 1 AND trim(line) <> ''
