-- Over-long text, and money text that is not a number or too large once rounded.
WITH amounts AS (
    SELECT amount,
           CASE WHEN regexp_full_match(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN round(TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DECIMAL(38, 18)), 2) END AS v
    FROM payments WHERE amount IS NOT NULL
)
SELECT 'payments' AS table_name, 'transId' AS column_name, 'length' AS rule, transId AS value, count(*) AS rows
FROM payments WHERE length(transId) > 64 GROUP BY transId
UNION ALL
SELECT 'voucher_uses', 'voucherCode', 'length', voucherCode, count(*)
FROM voucher_uses WHERE length(voucherCode) > 64 GROUP BY voucherCode
UNION ALL
SELECT 'voucher_uses', 'status', 'length', status, count(*)
FROM voucher_uses WHERE length(status) > 32 GROUP BY status
UNION ALL
SELECT 'payments', 'amount', 'amount', amount, count(*)
FROM amounts WHERE v IS NULL OR abs(v) >= 10000000000 GROUP BY amount
