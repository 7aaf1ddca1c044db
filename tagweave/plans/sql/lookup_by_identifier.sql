WITH ids AS (SELECT DISTINCT x AS identifier FROM members, unnest([mobile, email, qq, id_card]) AS u(x)
             WHERE x IS NOT NULL),
k AS (SELECT identifier, CASE WHEN regexp_full_match(identifier, '1[0-9]{10}') THEN 'mobile'
                               WHEN contains(identifier, '@') THEN 'email'
                               WHEN regexp_full_match(identifier, '[0-9]{5,11}') THEN 'qq'
                               WHEN regexp_full_match(identifier, '[0-9]{17}[0-9X]') THEN 'id_card'
                               ELSE 'unknown' END AS kind FROM ids),
c AS (SELECT id, 'mobile' AS kind, mobile AS v FROM members UNION ALL SELECT id, 'email', email FROM members
      UNION ALL SELECT id, 'qq', qq FROM members UNION ALL SELECT id, 'id_card', id_card FROM members)
SELECT DISTINCT k.identifier, k.kind, c.id FROM k LEFT JOIN c ON c.kind = k.kind AND c.v = k.identifier
