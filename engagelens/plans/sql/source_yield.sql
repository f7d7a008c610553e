SELECT _source,
       CAST(row_number() OVER (ORDER BY grp, ord, _source) AS INTEGER) AS priority,
       listed, coalesce(n.new, 0) AS new,
       sum(coalesce(n.new, 0)) OVER (ORDER BY grp, ord, _source ROWS UNBOUNDED PRECEDING) AS cumulative
FROM (SELECT _source, grp, ord, sum(coalesce(len(items), 0)) AS listed FROM taken_lists GROUP BY ALL) l
LEFT JOIN (SELECT _source, count(*) AS new FROM candidates GROUP BY _source) n USING (_source)
