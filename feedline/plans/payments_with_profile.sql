-- Each payment with the payer's newest profile at or before its time.
WITH versions AS (
    SELECT userid, updatedTime AS profile_from, birthdate, profileLevel, gender FROM profile_updates
    WHERE userid IS NOT NULL AND updatedTime IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY userid, updatedTime ORDER BY birthdate NULLS LAST, profileLevel NULLS LAST, gender NULLS LAST
    ) = 1
)
SELECT p.transId, p.transStatus, p.userid, p.transactionTime, p.appId, p.transType, p.amount, p.pmcId, p.batch_date, p.source_file,
       v.profile_from, v.birthdate, v.profileLevel, g.label AS gender
FROM payments p ASOF LEFT JOIN versions v ON p.userid = v.userid AND p.transactionTime >= v.profile_from
LEFT JOIN (SELECT DISTINCT code, label FROM code_labels WHERE lookup = 'gender') g ON v.gender = g.code
