-- Campaign lines without their wrapping quotes, split on tab; empty fields are NULL.
WITH l AS (
    SELECT string_split(regexp_replace(line, '^"|"$', '', 'g'), chr(9)) AS f
    FROM landing_lines
    WHERE path = 'configs/campaign.tsv' AND line_no > 1 AND trim(line) <> ''
)
SELECT CAST(NULLIF(trim(f[1]), '') AS INTEGER) AS campaignID,
       CAST(NULLIF(trim(f[2]), '') AS INTEGER) AS type,
       CAST(NULLIF(trim(f[3]), '') AS TIMESTAMP) AS expireDate,
       CAST(NULLIF(trim(f[4]), '') AS BIGINT) AS expireTime
FROM l
