SELECT rpid, bvid, message, confidence,
       (SELECT count(*) FROM analyzed WHERE sentiment_label = 'neutral') AS neutral_total
FROM analyzed WHERE sentiment_label = 'neutral'
ORDER BY md5('42' || CAST(rpid AS VARCHAR)), rpid
LIMIT 5
