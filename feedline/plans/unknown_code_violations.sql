-- Rows per day and gender code that the gender lookup cannot decode.
SELECT batch_date, gender, count(*) AS rows
FROM profile_updates p
WHERE p.gender IS NULL
   OR NOT EXISTS (SELECT 1 FROM code_labels c WHERE c.lookup = 'gender' AND c.code = p.gender)
GROUP BY batch_date, gender
