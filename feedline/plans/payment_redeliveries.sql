-- Payment ids with two or more rows, their days and their statuses on the last day.
WITH p AS (
    SELECT * FROM payments WHERE transId IS NOT NULL
),
g AS (
    SELECT transId, count(*) AS deliveries, count(DISTINCT batch_date) AS days,
           min(batch_date) AS first_day, max(batch_date) AS last_day
    FROM p GROUP BY transId HAVING count(*) >= 2
)
SELECT g.transId, g.deliveries, g.days, g.first_day, g.last_day,
       coalesce((SELECT list(DISTINCT p.transStatus ORDER BY p.transStatus) FROM p
                  WHERE p.transId = g.transId AND p.batch_date = g.last_day AND p.transStatus IS NOT NULL),
                []::INTEGER[]) AS last_statuses
FROM g
