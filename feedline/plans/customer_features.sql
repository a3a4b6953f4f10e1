-- Profile, payment and voucher activity of every customer, with scores by exact rank.
WITH distinct_rows AS (SELECT DISTINCT * FROM payments),
clashes AS (
    SELECT batch_date, transId FROM distinct_rows WHERE transId IS NOT NULL GROUP BY batch_date, transId HAVING count(*) > 1
),
accepted AS (
    SELECT d.* REPLACE (CAST(round(TRY_CAST(trim(amount, E' \t\n\x0b\x0c\r') AS DECIMAL(38, 18)), 2) AS DECIMAL(36, 2)) AS amount)
    FROM distinct_rows d
    WHERE transId IS NOT NULL AND transStatus IS NOT NULL AND userid IS NOT NULL AND transactionTime IS NOT NULL
      AND appId IS NOT NULL AND length(transId) <= 64
      AND transType IN (SELECT code FROM code_labels WHERE lookup = 'trans_type')
      AND regexp_full_match(trim(amount, E' \t\n\x0b\x0c\r'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
      AND NOT EXISTS (SELECT 1 FROM clashes c WHERE c.batch_date = d.batch_date AND c.transId = d.transId)
),
settled AS (
    SELECT transId, transStatus, userid, transactionTime, appId, transType, CAST(amount AS DECIMAL(12, 2)) AS amount, pmcId,
           min(batch_date) OVER (PARTITION BY transId) AS first_day, batch_date AS last_day
    FROM accepted WHERE abs(amount) < 10000000000
    QUALIFY row_number() OVER (PARTITION BY transId ORDER BY batch_date DESC) = 1
),
activity AS (
    SELECT userid, count(*) AS payments, CAST(sum(amount) AS DECIMAL(22, 2)) AS amount_total, max(transactionTime) AS last_payment
    FROM settled GROUP BY userid
),
scored AS (
    SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_payment) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
           CAST(1 + 5 * (rank() OVER (ORDER BY payments) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
           CAST(1 + 5 * (rank() OVER (ORDER BY amount_total) - 1) // count(*) OVER () AS INTEGER) AS amount_score
    FROM activity
),
apps AS (
    SELECT userid, appId AS top_app FROM settled GROUP BY userid, appId
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY count(*) DESC, appId) = 1
),
profiles AS (
    SELECT userid, birthdate, profileLevel, gender FROM profile_updates WHERE userid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY userid
        ORDER BY updatedTime DESC NULLS LAST, birthdate NULLS LAST, profileLevel NULLS LAST, gender NULLS LAST, source_file NULLS LAST
    ) = 1
),
vouchers AS (SELECT userid, count(DISTINCT voucherCode) AS vouchers FROM voucher_uses WHERE userid IS NOT NULL GROUP BY userid)
SELECT userid, birthdate, profileLevel, gender, coalesce(payments, 0) AS payments, amount_total, last_payment, top_app,
       coalesce(vouchers, 0) AS vouchers, recency_score, frequency_score, amount_score
FROM profiles FULL JOIN (SELECT * FROM scored JOIN apps USING (userid)) USING (userid) FULL JOIN vouchers USING (userid)
