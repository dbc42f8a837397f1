-- Violation rows per integrity check and table; capacity findings count against classrooms.
WITH roles AS ({{include:check_roles}}),
capacity AS ({{include:check_capacity}}),
uniq AS ({{include:check_unique}}),
fks AS ({{include:check_foreign_keys}}),
domains AS ({{include:check_domains}})
SELECT 'check_roles' AS check_name, table_name, count(*) AS findings FROM roles GROUP BY table_name
UNION ALL SELECT 'check_capacity', 'classrooms', count(*) FROM capacity HAVING count(*) > 0
UNION ALL SELECT 'check_unique', table_name, count(*) FROM uniq GROUP BY table_name
UNION ALL SELECT 'check_foreign_keys', table_name, count(*) FROM fks GROUP BY table_name
UNION ALL SELECT 'check_domains', table_name, count(*) FROM domains GROUP BY table_name
