-- One row per (batch_date, userid): newest time, then the other columns ascending, NULLs last.
SELECT batch_date, userid, birthdate, profileLevel, gender, updatedTime, source_file
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY batch_date, userid
        ORDER BY updatedTime DESC NULLS LAST, birthdate ASC NULLS LAST, profileLevel ASC NULLS LAST,
                 gender ASC NULLS LAST, source_file ASC NULLS LAST
    ) AS n
    FROM profile_updates
    WHERE userid IS NOT NULL
) t
WHERE n = 1
