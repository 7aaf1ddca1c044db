SELECT id, CAST(year(birthday) AS INTEGER) AS y, CAST(month(birthday) AS INTEGER) AS m,
  CAST(day(birthday) AS INTEGER) AS d, CAST(day(last_day(birthday)) AS INTEGER) AS month_days,
  CAST(CASE WHEN (year(birthday) % 4 = 0 AND year(birthday) % 100 <> 0) OR year(birthday) % 400 = 0 THEN 366 ELSE 365 END AS INTEGER) AS year_days,
  CAST(date_trunc('month', birthday) AS DATE) AS first_day, last_day(birthday) AS last_day,
  CAST(isodow(date_trunc('month', birthday)) AS INTEGER) AS first_wd, CAST(isodow(last_day(birthday)) AS INTEGER) AS last_wd
FROM members WHERE birthday IS NOT NULL
