SELECT id, CASE WHEN mobile IS NULL THEN '' WHEN length(mobile) <= 6 THEN mobile
     ELSE substr(mobile, 1, 3) || repeat('*', length(mobile) - 6) || substr(mobile, length(mobile) - 2) END AS mobile_m, CASE WHEN id_card IS NULL THEN '' WHEN length(id_card) <= 6 THEN id_card
     ELSE substr(id_card, 1, 3) || repeat('*', length(id_card) - 6) || substr(id_card, length(id_card) - 2) END AS id_card_m,
  CASE WHEN email IS NULL THEN '' WHEN length(email) <= 6 THEN email
     ELSE substr(email, 1, 3) || repeat('*', length(email) - 6) || substr(email, length(email) - 2) END AS email_m, CASE WHEN username IS NULL THEN '' ELSE substr(username, 1, 1) || '**' END AS name_m FROM members
