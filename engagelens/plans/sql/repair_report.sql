SELECT 'status' AS report, s.value, count(r.status) AS n
FROM (VALUES ('fixed'), ('already_set'), ('no_tid'), ('unknown_tid')) s(value)
LEFT JOIN repaired r ON r.status = s.value
GROUP BY s.value
UNION ALL
SELECT 'fixed_category', category, count(*) FROM repaired WHERE status = 'fixed' GROUP BY category
UNION ALL
SELECT 'unknown_tid', CAST(tid AS VARCHAR), count(*) FROM repaired WHERE status = 'unknown_tid' GROUP BY tid
