SELECT CAST(id AS VARCHAR) AS row_key, 'detail' AS family, 'username' AS qualifier, username AS value FROM members WHERE id IS NOT NULL AND username IS NOT NULL
UNION ALL
SELECT CAST(id AS VARCHAR) AS row_key, 'detail' AS family, 'email' AS qualifier, email AS value FROM members WHERE id IS NOT NULL AND email IS NOT NULL
UNION ALL
SELECT CAST(id AS VARCHAR) AS row_key, 'detail' AS family, 'mobile' AS qualifier, mobile AS value FROM members WHERE id IS NOT NULL AND mobile IS NOT NULL
UNION ALL
SELECT CAST(id AS VARCHAR) AS row_key, 'detail' AS family, 'qq' AS qualifier, qq AS value FROM members WHERE id IS NOT NULL AND qq IS NOT NULL
UNION ALL
SELECT CAST(id AS VARCHAR) AS row_key, 'detail' AS family, 'id_card' AS qualifier, id_card AS value FROM members WHERE id IS NOT NULL AND id_card IS NOT NULL
UNION ALL
SELECT CAST(id AS VARCHAR) AS row_key, 'detail' AS family, 'gender' AS qualifier, CAST(gender AS VARCHAR) AS value FROM members WHERE id IS NOT NULL AND gender IS NOT NULL
UNION ALL
SELECT CAST(id AS VARCHAR) AS row_key, 'detail' AS family, 'birthday' AS qualifier, strftime(birthday, '%Y-%m-%d') AS value FROM members WHERE id IS NOT NULL AND birthday IS NOT NULL
UNION ALL
SELECT CAST(id AS VARCHAR) AS row_key, 'detail' AS family, 'register_time' AS qualifier, CAST(register_time AS VARCHAR) AS value FROM members WHERE id IS NOT NULL AND register_time IS NOT NULL
UNION ALL
SELECT CAST(id AS VARCHAR) AS row_key, 'detail' AS family, 'last_login_time' AS qualifier, CAST(last_login_time AS VARCHAR) AS value FROM members WHERE id IS NOT NULL AND last_login_time IS NOT NULL
UNION ALL
SELECT CAST(id AS VARCHAR) AS row_key, 'detail' AS family, 'job' AS qualifier, CAST(job AS VARCHAR) AS value FROM members WHERE id IS NOT NULL AND job IS NOT NULL
UNION ALL
SELECT CAST(id AS VARCHAR) AS row_key, 'detail' AS family, 'marriage' AS qualifier, CAST(marriage AS VARCHAR) AS value FROM members WHERE id IS NOT NULL AND marriage IS NOT NULL
UNION ALL
SELECT CAST(id AS VARCHAR) AS row_key, 'detail' AS family, 'political_face' AS qualifier, CAST(political_face AS VARCHAR) AS value FROM members WHERE id IS NOT NULL AND political_face IS NOT NULL
UNION ALL
SELECT CAST(id AS VARCHAR) AS row_key, 'detail' AS family, 'nationality' AS qualifier, nationality AS value FROM members WHERE id IS NOT NULL AND nationality IS NOT NULL
UNION ALL
SELECT CAST(id AS VARCHAR) AS row_key, 'detail' AS family, 'ethnicity' AS qualifier, CAST(ethnicity AS VARCHAR) AS value FROM members WHERE id IS NOT NULL AND ethnicity IS NOT NULL
UNION ALL
SELECT CAST(id AS VARCHAR) AS row_key, 'detail' AS family, 'education' AS qualifier, CAST(education AS VARCHAR) AS value FROM members WHERE id IS NOT NULL AND education IS NOT NULL
UNION ALL
SELECT CAST(id AS VARCHAR) AS row_key, 'detail' AS family, 'home_town' AS qualifier, home_town AS value FROM members WHERE id IS NOT NULL AND home_town IS NOT NULL
UNION ALL
SELECT CAST(id AS VARCHAR) AS row_key, 'detail' AS family, 'district' AS qualifier, district AS value FROM members WHERE id IS NOT NULL AND district IS NOT NULL
UNION ALL
SELECT CAST(id AS VARCHAR) AS row_key, 'detail' AS family, 'height' AS qualifier, CAST(height AS VARCHAR) AS value FROM members WHERE id IS NOT NULL AND height IS NOT NULL
UNION ALL
SELECT CAST(id AS VARCHAR) AS row_key, 'detail' AS family, 'house_value' AS qualifier, CAST(house_value AS VARCHAR) AS value FROM members WHERE id IS NOT NULL AND house_value IS NOT NULL
UNION ALL
SELECT CAST(id AS VARCHAR) AS row_key, 'detail' AS family, 'car_value' AS qualifier, CAST(car_value AS VARCHAR) AS value FROM members WHERE id IS NOT NULL AND car_value IS NOT NULL
