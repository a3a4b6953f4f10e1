-- Reasons per payments row of the newest day; identical copies after the first are repeats.
WITH day AS (
    SELECT * FROM payments WHERE batch_date = (SELECT max(batch_date) FROM payments)
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY transId, transStatus, userid, transactionTime, appId,
                                              transType, amount, pmcId, batch_date, source_file) AS copy
    FROM day
),
versions AS (
    SELECT transId, count(*) AS n FROM (SELECT DISTINCT * FROM day WHERE transId IS NOT NULL) GROUP BY transId
),
flagged AS (
    SELECT n.transId, n.source_file,
           list_sort(list_filter([
               CASE WHEN n.transId IS NULL OR n.transStatus IS NULL OR n.userid IS NULL OR n.transactionTime IS NULL
                         OR n.appId IS NULL OR n.transType IS NULL OR n.amount IS NULL THEN 'required' END,
               CASE WHEN length(n.transId) > 64 THEN 'length' END,
               CASE WHEN n.amount IS NOT NULL AND (v.v IS NULL OR abs(v.v) >= 10000000000) THEN 'amount' END,
               CASE WHEN n.transType IS NOT NULL AND NOT EXISTS (
                         SELECT 1 FROM code_labels c WHERE c.lookup = 'trans_type' AND c.code = n.transType)
                    THEN 'orphan' END,
               CASE WHEN k.n >= 2 THEN 'key' END,
               CASE WHEN n.copy > 1 THEN 'repeat' END
           ], lambda x: x IS NOT NULL)) AS reasons
    FROM numbered n
    LEFT JOIN versions k ON n.transId = k.transId
    LEFT JOIN (
        SELECT DISTINCT amount,
               CASE WHEN regexp_full_match(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                    THEN round(TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DECIMAL(38, 18)), 2) END AS v
        FROM day
    ) v ON n.amount = v.amount
)
SELECT transId, source_file, len(reasons) = 0 AS accepted, reasons FROM flagged
