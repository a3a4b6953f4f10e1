-- Every campaign id moved up by 10000 in campaigns and promotions; uses per updated id.
WITH m AS (SELECT campaignID AS old_id, campaignID + 10000 AS new_id FROM campaigns),
uses AS (
    SELECT coalesce(m.new_id, v.campaignID) AS campaignID
    FROM voucher_uses v LEFT JOIN m ON v.campaignID = m.old_id
),
updated AS (
    SELECT coalesce(m.new_id, c.campaignID) AS campaignID FROM campaigns c LEFT JOIN m ON c.campaignID = m.old_id
)
SELECT campaignID, count(*) AS uses,
       campaignID IS NOT NULL AND campaignID IN (SELECT campaignID FROM updated) AS known
FROM uses GROUP BY campaignID
