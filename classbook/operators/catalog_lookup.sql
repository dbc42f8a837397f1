-- Each user's country with its catalog position, null when the catalog lacks it.
WITH catalog(code, idx) AS (VALUES ('US', 0), ('IN', 1), ('GB', 2), ('CA', 3), ('AU', 4), ('IE', 5), ('NZ', 6),
                                   ('PK', 7), ('SG', 8), ('MY', 9), ('BB', 10), ('KN', 11))
SELECT u.user_id, u.country, c.idx AS country_index
FROM users u LEFT JOIN catalog c ON c.code = upper(regexp_replace(u.country, '^[ \t\n\r\f]+|[ \t\n\r\f]+$', '', 'g'))
