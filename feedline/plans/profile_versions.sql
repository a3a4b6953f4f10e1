-- Distinct versions with the next greater time of the same user as their end.
WITH v AS (
    SELECT DISTINCT userid, updatedTime, birthdate, profileLevel, gender
    FROM profile_updates
    WHERE userid IS NOT NULL AND updatedTime IS NOT NULL
),
t AS (
    SELECT DISTINCT userid, updatedTime FROM v
),
n AS (
    SELECT userid, updatedTime, lead(updatedTime) OVER (PARTITION BY userid ORDER BY updatedTime) AS valid_to
    FROM t
)
SELECT v.userid, v.updatedTime AS valid_from, n.valid_to, v.birthdate, v.profileLevel, v.gender,
       n.valid_to IS NULL AS is_current
FROM v JOIN n ON v.userid = n.userid AND v.updatedTime = n.updatedTime
