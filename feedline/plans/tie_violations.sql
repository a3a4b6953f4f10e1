-- Newest rows of a (batch_date, userid) tied on time: their count and distinct versions.
WITH clean AS (
    SELECT * FROM profile_updates WHERE userid IS NOT NULL AND updatedTime IS NOT NULL
),
m AS (
    SELECT batch_date, userid, max(updatedTime) AS mt FROM clean GROUP BY batch_date, userid
)
SELECT c.batch_date, c.userid, c.updatedTime, count(*) AS rows,
       count(DISTINCT (c.birthdate, c.profileLevel, c.gender)) AS versions
FROM clean c JOIN m ON c.batch_date = m.batch_date AND c.userid = m.userid AND c.updatedTime = m.mt
GROUP BY c.batch_date, c.userid, c.updatedTime
HAVING count(*) >= 2
