SELECT kind, status, count(*) AS n FROM parsed GROUP BY kind, status
