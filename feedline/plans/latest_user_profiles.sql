-- Newest profile per (batch_date, userid) in grouped-maximum form, gender decoded.
WITH gender AS (
    SELECT DISTINCT code, label FROM code_labels WHERE lookup = 'gender'
),
newest AS (
    SELECT batch_date, userid, max(updatedTime) AS mt
    FROM profile_updates
    GROUP BY batch_date, userid
)
SELECT p.userid, p.birthdate, p.profileLevel, g.label AS gender, p.updatedTime, p.batch_date
FROM profile_updates p
JOIN newest n
  ON p.batch_date = n.batch_date AND p.userid IS NOT DISTINCT FROM n.userid
LEFT JOIN gender g ON p.gender = g.code
WHERE p.updatedTime = n.mt OR n.mt IS NULL
