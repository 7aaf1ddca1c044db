SELECT id,
  CASE WHEN mobile IS NOT NULL THEN regexp_full_match(mobile, '1[3-9][0-9]{9}') END AS mobile_ok,
  CASE WHEN email IS NOT NULL THEN regexp_full_match(lower(email), '[a-z0-9._+\-]+@([a-z0-9\-]+\.)+[a-z]{2,}') END AS email_ok,
  CASE WHEN qq IS NOT NULL THEN regexp_full_match(qq, '[1-9][0-9]{4,10}') END AS qq_ok,
  CASE WHEN id_card IS NOT NULL THEN regexp_full_match(upper(id_card), '[0-9]{17}[0-9X]') END AS id_card_ok,
  CASE WHEN username IS NOT NULL THEN regexp_full_match(username, '[\p{L}0-9_]{4,20}') END AS username_ok
FROM members
