SELECT request_id, requested_at, nullif(regexp_extract(text, 'BV[A-Za-z0-9]{10}'), '') AS bvid
FROM analyze_request
