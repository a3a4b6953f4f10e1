-- Payments right-joined to merchant apps: known-merchant payments plus one padded row per unused app.
SELECT m.appId, p.transId, p.transStatus, p.userid, p.transactionTime, p.transType, p.amount, p.pmcId, p.batch_date
FROM payments p RIGHT JOIN merchant_apps m ON p.appId = m.appId
