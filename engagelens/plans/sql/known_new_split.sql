SELECT request_id, bvid,
       CASE WHEN bvid IS NULL THEN 'invalid'
            WHEN bvid IN (SELECT bvid FROM serving_videos) THEN 'cached' ELSE 'new' END AS status
FROM (SELECT request_id, nullif(regexp_extract(text, 'BV[A-Za-z0-9]{10}'), '') AS bvid FROM analyze_request)
