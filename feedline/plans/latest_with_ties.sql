-- Grouped maximum joined back with a right outer join: NULL keys or maxima match nothing.
WITH m AS (
    SELECT batch_date, userid, max(updatedTime) AS updatedTime
    FROM profile_updates
    GROUP BY batch_date, userid
)
SELECT m.userid, p.birthdate, p.profileLevel, p.gender, p.updatedTime, m.batch_date
FROM profile_updates p
RIGHT JOIN m
  ON p.batch_date = m.batch_date AND p.userid = m.userid AND p.updatedTime = m.updatedTime
