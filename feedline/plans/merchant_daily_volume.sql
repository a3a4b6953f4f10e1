-- Payments, parsed money and unparsed amounts per day and app, flagged by the merchant dimension.
WITH p AS (
    SELECT batch_date, appId,
           CASE WHEN regexp_full_match(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN round(TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DECIMAL(38, 18)), 2) END AS money
    FROM payments
),
v AS (SELECT *, CASE WHEN abs(money) < 10000000000 THEN CAST(money AS DECIMAL(12, 2)) END AS amount FROM p)
SELECT batch_date, appId, count(*) AS payments, CAST(sum(amount) AS DECIMAL(22, 2)) AS amount,
       count(*) FILTER (WHERE amount IS NULL) AS unparsed,
       coalesce(appId IN (SELECT appId FROM merchant_apps), false) AS known
FROM v GROUP BY batch_date, appId
