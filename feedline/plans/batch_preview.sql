-- First 20 rows of the newest users day in a total order.
SELECT CAST(row_number() OVER (ORDER BY userid ASC NULLS LAST, updatedTime DESC NULLS LAST,
           birthdate ASC NULLS LAST, profileLevel ASC NULLS LAST, gender ASC NULLS LAST,
           source_file ASC NULLS LAST) AS INTEGER) AS position,
       userid, birthdate, profileLevel, gender, updatedTime, source_file
FROM profile_updates
WHERE batch_date = (SELECT max(batch_date) FROM profile_updates)
ORDER BY position
LIMIT 20
