SELECT bvid, aid, _source FROM candidates
WHERE bvid NOT IN (SELECT regexp_replace(line, '^[ \t\r\n\f\x0B]+|[ \t\r\n\f\x0B]+$', '', 'g') FROM crawl_ledger)
