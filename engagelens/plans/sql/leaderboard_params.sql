, listed AS (
    SELECT v.bvid, v.title, v.category, v.owner_name, v.view_count, v.like_count, v.coin_count, v.favorite_count,
           s.quality_q, s.score_static, s.score_dynamic, s.rank_static, s.rank_dynamic, s.rank_change
    FROM serving_videos v JOIN serving_scores s USING (bvid)
),
calls AS (
    SELECT * FROM (VALUES (1, true, 'static', 3, 10), (2, true, 'dynamic', 0, 20), (3, false, 'static', 15, 1000),
                          (4, false, 'dynamic', 5, 10)) t(call, largest_only, mode, skipped, size)
),
largest AS (
    SELECT category FROM listed WHERE category <> '' GROUP BY category ORDER BY count(*) DESC, category LIMIT 1
)
SELECT call, l.*, CASE mode WHEN 'static' THEN rank_static ELSE rank_dynamic END AS current_rank,
       row_number() OVER w AS list_position, count(*) OVER (PARTITION BY call) AS total
FROM calls JOIN listed l ON NOT largest_only OR l.category = (SELECT category FROM largest)
WINDOW w AS (PARTITION BY call ORDER BY CASE mode WHEN 'static' THEN score_static ELSE score_dynamic END DESC, bvid)
QUALIFY row_number() OVER w > skipped AND row_number() OVER w <= skipped + size
