WITH u AS (SELECT id,
  arg_max(username, (modified, username)) FILTER (WHERE username IS NOT NULL) AS username,
  arg_max(email, (modified, email)) FILTER (WHERE email IS NOT NULL) AS email,
  arg_max(mobile, (modified, mobile)) FILTER (WHERE mobile IS NOT NULL) AS mobile,
  arg_max(gender, (modified, gender)) FILTER (WHERE gender IS NOT NULL) AS gender,
  arg_max(birthday, (modified, birthday)) FILTER (WHERE birthday IS NOT NULL) AS birthday,
  arg_max(job, (modified, job)) FILTER (WHERE job IS NOT NULL) AS job,
  arg_max(marriage, (modified, marriage)) FILTER (WHERE marriage IS NOT NULL) AS marriage,
  arg_max(nationality, (modified, nationality)) FILTER (WHERE nationality IS NOT NULL) AS nationality,
  arg_max(education, (modified, education)) FILTER (WHERE education IS NOT NULL) AS education,
  arg_max(house_value, (modified, house_value)) FILTER (WHERE house_value IS NOT NULL) AS house_value
  FROM (SELECT DISTINCT * FROM member_updates) GROUP BY id)
SELECT coalesce(m.id, u.id) AS id, coalesce(u.username, m.username) AS username, coalesce(u.email, m.email) AS email, coalesce(u.mobile, m.mobile) AS mobile, m.qq, m.id_card, coalesce(u.gender, m.gender) AS gender, coalesce(u.birthday, m.birthday) AS birthday, m.register_time, m.last_login_time, coalesce(u.job, m.job) AS job, coalesce(u.marriage, m.marriage) AS marriage, m.political_face, coalesce(u.nationality, m.nationality) AS nationality, m.ethnicity, coalesce(u.education, m.education) AS education, m.home_town, m.district, m.height, coalesce(u.house_value, m.house_value) AS house_value, m.car_value
FROM members m FULL JOIN u ON u.id = m.id
