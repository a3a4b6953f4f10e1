-- Non-NULL child values without a parent, with the number of rows carrying them.
SELECT 'promotions.campaignID' AS relation, campaignID AS value, count(*) AS rows
FROM voucher_uses v
WHERE campaignID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM campaigns c WHERE c.campaignID = v.campaignID)
GROUP BY campaignID
UNION ALL
SELECT 'transactions.transType', transType, count(*)
FROM payments p
WHERE transType IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM code_labels c WHERE c.lookup = 'trans_type' AND c.code = p.transType)
GROUP BY transType
UNION ALL
SELECT 'users.profileLevel', profileLevel, count(*)
FROM profile_updates u
WHERE profileLevel IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM code_labels c WHERE c.lookup = 'profile_level' AND c.code = u.profileLevel)
GROUP BY profileLevel
