SELECT bvid,
       CASE WHEN view_count IS NULL THEN '-'
            WHEN view_count >= 100000000 THEN CAST(round(CAST(view_count AS DECIMAL(38, 0)) / 100000000, 1) AS DECIMAL(38, 1)) || '亿'
            WHEN view_count >= 10000 THEN CAST(round(CAST(view_count AS DECIMAL(38, 0)) / 10000, 1) AS DECIMAL(38, 1)) || '万'
            ELSE format('{:,}', view_count) END AS view_label,
       CASE WHEN duration IS NULL OR duration = 0 THEN '-'
            ELSE CAST(duration // 60 AS VARCHAR) || ':' || lpad(CAST(duration % 60 AS VARCHAR), 2, '0') END AS duration_label,
       CASE WHEN pubdate IS NULL THEN '-'
            WHEN secs // 60 < 1 THEN '刚刚'
            WHEN secs // 60 < 60 THEN CAST(secs // 60 AS VARCHAR) || ' 分钟前'
            WHEN secs // 3600 < 24 THEN CAST(secs // 3600 AS VARCHAR) || ' 小时前'
            WHEN secs // 86400 < 7 THEN CAST(secs // 86400 AS VARCHAR) || ' 天前'
            WHEN secs // 86400 < 30 THEN CAST(secs // 86400 // 7 AS VARCHAR) || ' 周前'
            WHEN year(pubdate) = year(as_of) THEN month(pubdate) || ' 月 ' || day(pubdate) || ' 日'
            ELSE year(pubdate) || ' 年 ' || month(pubdate) || ' 月 ' || day(pubdate) || ' 日' END AS age_label,
       CASE WHEN length(title) > 30 THEN substring(title, 1, 30) || '...' ELSE title END AS title_short
FROM (SELECT v.*, a.as_of, CAST(epoch(a.as_of) - epoch(v.pubdate) AS BIGINT) AS secs
      FROM serving_videos v
      CROSS JOIN (SELECT timezone('Asia/Shanghai', max(crawled_at)) AS as_of FROM video_raw) a)
