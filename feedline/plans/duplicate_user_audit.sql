-- Keys of a day with more than one row; rows kept by newest-row selection.
WITH g AS (
    SELECT batch_date, userid, count(*) AS rows_before, max(updatedTime) AS mt
    FROM profile_updates
    WHERE userid IS NOT NULL
    GROUP BY batch_date, userid
)
SELECT g.batch_date, g.userid, g.rows_before,
       (SELECT count(*) FROM profile_updates p
         WHERE p.batch_date = g.batch_date AND p.userid = g.userid
           AND (p.updatedTime = g.mt OR g.mt IS NULL)) AS rows_after
FROM g
WHERE g.rows_before > 1
