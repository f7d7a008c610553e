SELECT bvid, aid, rpid, uid, uname, "level", timezone('Asia/Shanghai', to_timestamp(ctime)) AS ctime,
       like_count, reply_count, message
FROM by_rpid
QUALIFY row_number() OVER (PARTITION BY bvid, message ORDER BY crawled_at, position) = 1
