-- The newest day's one-per-user profiles merged into the one-per-user profiles of earlier days.
WITH d AS (SELECT max(batch_date) AS day FROM profile_updates),
ranked AS (
    SELECT *, batch_date < (SELECT day FROM d) AS before_day,
           row_number() OVER (
               PARTITION BY userid, batch_date < (SELECT day FROM d)
               ORDER BY updatedTime DESC NULLS LAST, birthdate ASC NULLS LAST, profileLevel ASC NULLS LAST,
                        gender ASC NULLS LAST, source_file ASC NULLS LAST) AS n
    FROM profile_updates
    WHERE userid IS NOT NULL AND batch_date <= (SELECT day FROM d)
),
cur AS (SELECT * FROM ranked WHERE before_day AND n = 1),
inc AS (SELECT * FROM ranked WHERE NOT before_day AND n = 1),
j AS (
    SELECT c.userid AS c_userid, c.birthdate AS c_birthdate, c.profileLevel AS c_profileLevel, c.gender AS c_gender,
           c.updatedTime AS c_updatedTime, c.batch_date AS c_batch_date,
           i.userid AS i_userid, i.birthdate AS i_birthdate, i.profileLevel AS i_profileLevel, i.gender AS i_gender,
           i.updatedTime AS i_updatedTime, i.batch_date AS i_batch_date,
           c.userid IS NULL OR (i.userid IS NOT NULL AND i.updatedTime IS NOT NULL
                                AND (c.updatedTime IS NULL OR i.updatedTime > c.updatedTime)) AS take_new
    FROM cur c FULL OUTER JOIN inc i ON c.userid = i.userid
)
SELECT CASE WHEN take_new THEN i_userid ELSE c_userid END AS userid,
       CASE WHEN take_new THEN i_birthdate ELSE c_birthdate END AS birthdate,
       CASE WHEN take_new THEN i_profileLevel ELSE c_profileLevel END AS profileLevel,
       CASE WHEN take_new THEN i_gender ELSE c_gender END AS gender,
       CASE WHEN take_new THEN i_updatedTime ELSE c_updatedTime END AS updatedTime,
       CASE WHEN take_new THEN i_batch_date ELSE c_batch_date END AS batch_date
FROM j
