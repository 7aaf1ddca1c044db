WITH d AS (SELECT DISTINCT * FROM member_updates),
k AS (SELECT *, count(*) OVER (PARTITION BY id) AS n FROM d),
r AS (SELECT id, modified,
  CASE WHEN n > 1 THEN 'duplicate_key'
       WHEN email IS NOT NULL AND NOT regexp_full_match(email, '[^\s@]+@[^\s@]+\.[^\s@]+') THEN 'bad_email'
       WHEN mobile IS NOT NULL AND NOT regexp_full_match(mobile, '1[0-9]{10}') THEN 'bad_mobile'
       WHEN gender IS NOT NULL AND gender NOT IN (0, 1, 2) THEN 'bad_gender'
       WHEN birthday > DATE '2019-09-01' OR birthday < DATE '1900-01-02' THEN 'bad_birthday' END AS reason FROM k)
SELECT id, modified, reason IS NULL AS ok, reason FROM r
