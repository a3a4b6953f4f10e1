-- Newest profile per user over all days; one row per version, dated by its first day.
WITH gender AS (
    SELECT DISTINCT code, label FROM code_labels WHERE lookup = 'gender'
),
clean AS (
    SELECT * FROM profile_updates WHERE userid IS NOT NULL AND updatedTime IS NOT NULL
),
newest AS (
    SELECT userid, max(updatedTime) AS mt FROM clean GROUP BY userid
),
versions AS (
    SELECT c.userid, c.birthdate, c.profileLevel, c.gender, c.updatedTime, min(c.batch_date) AS batch_date
    FROM clean c JOIN newest n ON c.userid = n.userid AND c.updatedTime = n.mt
    GROUP BY c.userid, c.birthdate, c.profileLevel, c.gender, c.updatedTime
)
SELECT v.userid, v.birthdate, v.profileLevel, g.label AS gender, v.updatedTime, v.batch_date
FROM versions v LEFT JOIN gender g ON v.gender = g.code
