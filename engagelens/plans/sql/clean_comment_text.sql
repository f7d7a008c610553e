SELECT bvid, raw_rpid AS rpid, raw_message AS message, message AS cleaned,
       coalesce(length(message) BETWEEN 3 AND 500, false) AS passes
FROM prepared
