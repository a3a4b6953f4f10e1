-- Users present on two or more distinct days.
SELECT userid, count(DISTINCT batch_date) AS days, min(batch_date) AS first_day,
       max(batch_date) AS last_day, count(*) AS rows
FROM profile_updates
WHERE userid IS NOT NULL
GROUP BY userid
HAVING count(DISTINCT batch_date) >= 2
