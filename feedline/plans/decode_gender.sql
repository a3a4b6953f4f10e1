-- Every profile row with its gender label (NULL for NULL or unknown codes).
WITH gender AS (
    SELECT DISTINCT code, label FROM code_labels WHERE lookup = 'gender'
)
SELECT p.userid, p.birthdate, p.profileLevel, g.label AS gender, p.updatedTime, p.batch_date, p.source_file
FROM profile_updates p LEFT JOIN gender g ON p.gender = g.code
