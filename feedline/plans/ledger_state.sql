-- One entry per ledger feed and day, with its loads and latest load time.
WITH d AS (
    SELECT feed, batch_date, count(*) AS loads, max(loaded_at) AS last_loaded_at
    FROM load_ledger GROUP BY feed, batch_date
)
SELECT feed, batch_date, loads, last_loaded_at,
       batch_date = max(batch_date) OVER (PARTITION BY feed) AS last_day_of_feed
FROM d
