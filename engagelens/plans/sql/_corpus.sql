-- Shared stages of the batch pipeline, in DuckDB SQL, as common table
-- expressions: clean videos, clean comments, analyzed comments (model v2),
-- per-video quality and the scored video table.  Query files are appended
-- after these definitions.
WITH
valid_videos AS (
    SELECT * FROM video_raw
    WHERE bvid IS NOT NULL AND title IS NOT NULL AND coalesce(stat."view" > 0, false)
),
clean_videos AS (
    SELECT bvid, aid, category, title, "desc", tname, tid, duration,
           CASE WHEN pubdate BETWEEN -62135596800 AND 253402300799
                THEN timezone('Asia/Shanghai', to_timestamp(pubdate)) END AS pubdate,
           CASE WHEN regexp_full_match(owner.mid, '[+-]?[0-9]+')
                THEN TRY_CAST(owner.mid AS BIGINT) END AS owner_uid,
           owner."name" AS owner_name,
           stat."view" AS view_count, stat."like" AS like_count, stat.coin AS coin_count,
           stat.favorite AS favorite_count, stat."share" AS share_count,
           stat.reply AS reply_count, stat.danmaku AS danmaku_count
    FROM valid_videos
    QUALIFY row_number() OVER (PARTITION BY bvid ORDER BY crawled_at DESC) = 1
),
exploded AS (
    SELECT bvid, aid, crawled_at, unnest(comments) AS e,
           generate_subscripts(comments, 1) - 1 AS position
    FROM comment_raw
),
prepared AS (
    SELECT bvid, aid, crawled_at, position, e.rpid AS raw_rpid, e.message AS raw_message,
           CASE WHEN regexp_full_match(e.rpid, '[+-]?[0-9]+') THEN TRY_CAST(e.rpid AS BIGINT) END AS rpid,
           CASE WHEN regexp_full_match(e.uid, '[+-]?[0-9]+') THEN TRY_CAST(e.uid AS BIGINT) END AS uid,
           e.uname AS uname, e."level" AS "level", e.ctime AS ctime,
           e."like" AS like_count, e.rcount AS reply_count,
           nullif(trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
               e.message,
               '^回复[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]*@[^\t-\r\x{1c}-\x{20}\x{85}\p{Z}:：]+[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]*[:：][\t-\r\x{1c}-\x{20}\x{85}\p{Z}]*', '', 'g'),
               '\[[^\[\]]{1,15}\]', '', 'g'),
               '(?:https?://|www\.)[^\t-\r\x{1c}-\x{20}\x{85}\p{Z}]*', '', 'g'),
               '@[\p{L}\p{N}_-]{1,30}', '', 'g'),
               '[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+', ' ', 'g')), '') AS message
    FROM exploded
),
by_rpid AS (
    SELECT * FROM prepared
    WHERE rpid IS NOT NULL AND length(message) BETWEEN 3 AND 500
    QUALIFY row_number() OVER (PARTITION BY rpid ORDER BY crawled_at DESC) = 1
),
clean_comments AS (
    SELECT bvid, aid, rpid, uid, uname, "level",
           timezone('Asia/Shanghai', to_timestamp(ctime)) AS ctime,
           like_count, reply_count, message
    FROM by_rpid
    QUALIFY row_number() OVER (PARTITION BY bvid, uid, message ORDER BY rpid) = 1
),
probs_v2 AS (
    SELECT rpid, arg_max(probs, scored_at)[2] AS p
    FROM comment_probs
    WHERE probs IS NOT NULL AND model_id = 'v2'
    GROUP BY rpid
),
analyzed AS (
    SELECT c.bvid, c.rpid, c.uid, c.like_count, c.message,
           CASE WHEN greatest(p, 1 - p) < 0.65 THEN 'neutral'
                WHEN p > 0.5 THEN 'positive' ELSE 'negative' END AS sentiment_label,
           2 * p - 1 AS sentiment_score,
           greatest(p, 1 - p) AS confidence
    FROM clean_comments c JOIN probs_v2 USING (rpid)
),
quality_parts AS (
    SELECT bvid,
           sum(ln(1 + coalesce(like_count, 0)) * sentiment_score) AS ws,
           sum(ln(1 + coalesce(like_count, 0))) AS w,
           coalesce(stddev_samp(sentiment_score), 0) AS dev,
           avg(CASE WHEN confidence > 0.7e0 THEN 1.0e0 ELSE 0.0e0 END) AS d_score,
           count(rpid) AS comment_count_used
    FROM analyzed GROUP BY bvid
),
quality AS (
    SELECT bvid, s_score, c_score, d_score,
           least(greatest(0.5e0 / (1 + exp(-2 * s_score)) + 0.25e0 * c_score + 0.25e0 * d_score, 0), 1) AS quality_q,
           comment_count_used
    FROM (
        SELECT bvid, CASE WHEN w > 1e-9 THEN ws / w ELSE 0.0e0 END AS s_score,
               least(greatest(1 - dev, 0), 1) AS c_score, d_score, comment_count_used
        FROM quality_parts
    )
),
logs AS (
    SELECT bvid,
           ln(1 + coalesce(view_count, 0)) AS x_view, ln(1 + coalesce(like_count, 0)) AS x_like,
           ln(1 + coalesce(coin_count, 0)) AS x_coin, ln(1 + coalesce(favorite_count, 0)) AS x_favorite,
           ln(1 + coalesce(share_count, 0)) AS x_share
    FROM clean_videos
),
bounds AS (
    SELECT min(x_view) AS lo_view, max(x_view) AS hi_view, min(x_like) AS lo_like, max(x_like) AS hi_like,
           min(x_coin) AS lo_coin, max(x_coin) AS hi_coin, min(x_favorite) AS lo_favorite,
           max(x_favorite) AS hi_favorite, min(x_share) AS lo_share, max(x_share) AS hi_share
    FROM logs
),
norms AS (
    SELECT bvid,
           (x_view - lo_view) / CASE WHEN hi_view - lo_view > 1e-9 THEN hi_view - lo_view ELSE 1 END AS n_view,
           (x_like - lo_like) / CASE WHEN hi_like - lo_like > 1e-9 THEN hi_like - lo_like ELSE 1 END AS n_like,
           (x_coin - lo_coin) / CASE WHEN hi_coin - lo_coin > 1e-9 THEN hi_coin - lo_coin ELSE 1 END AS n_coin,
           (x_favorite - lo_favorite) / CASE WHEN hi_favorite - lo_favorite > 1e-9 THEN hi_favorite - lo_favorite ELSE 1 END AS n_favorite,
           (x_share - lo_share) / CASE WHEN hi_share - lo_share > 1e-9 THEN hi_share - lo_share ELSE 1 END AS n_share
    FROM logs CROSS JOIN bounds
),
scores AS (
    SELECT n.bvid, q.s_score, q.c_score, q.d_score, q.quality_q, q.comment_count_used,
           0.30e0 * n_view + 0.25e0 * n_like + 0.20e0 * n_coin + 0.15e0 * n_favorite + 0.10e0 * n_share AS score_static,
           (0.30e0 * (1 - 0.30e0 * qq) * n_view + 0.25e0 * (1 + 0.10e0 * qq) * n_like
            + 0.20e0 * (1 + 0.20e0 * qq) * n_coin + 0.15e0 * (1 + 0.15e0 * qq) * n_favorite
            + 0.10e0 * (1 + 0.15e0 * qq) * n_share + 0.20e0 * qq * qq)
           / (0.30e0 * (1 - 0.30e0 * qq) + 0.25e0 * (1 + 0.10e0 * qq) + 0.20e0 * (1 + 0.20e0 * qq)
              + 0.15e0 * (1 + 0.15e0 * qq) + 0.10e0 * (1 + 0.15e0 * qq) + 0.20e0 * qq) AS score_dynamic
    FROM (SELECT norms.*, coalesce(quality.quality_q, 0.5e0) AS qq FROM norms LEFT JOIN quality USING (bvid)) n
    LEFT JOIN quality q USING (bvid)
),
scored AS (
    SELECT *,
           CAST(dense_rank() OVER (ORDER BY round(score_static, 9) DESC) AS BIGINT) AS rank_static,
           CAST(dense_rank() OVER (ORDER BY round(score_dynamic, 9) DESC) AS BIGINT) AS rank_dynamic
    FROM scores
),
serving_videos AS (
    SELECT bvid, aid, coalesce(category, '') AS category, coalesce(substring(title, 1, 250), '') AS title,
           coalesce(substring("desc", 1, 5000), '') AS description, coalesce(tname, '') AS tname, tid,
           duration, pubdate, owner_uid, coalesce(owner_name, '') AS owner_name, view_count, like_count,
           coin_count, favorite_count, share_count, reply_count, danmaku_count
    FROM clean_videos
),
serving_scores AS (
    SELECT *, rank_static - rank_dynamic AS rank_change FROM scored
    WHERE bvid IN (SELECT bvid FROM serving_videos)
),
serving_comments AS (
    SELECT c.rpid, c.bvid, c.aid, c.uid, c.uname, c."level" AS user_level, c.ctime, c.like_count,
           c.reply_count, substring(c.message, 1, 1000) AS message,
           coalesce(a.sentiment_label, 'neutral') AS sentiment_label, a.sentiment_score, a.confidence
    FROM clean_comments c JOIN analyzed a USING (rpid)
    WHERE c.bvid IN (SELECT bvid FROM serving_videos)
),
payload AS (
    SELECT kind, request_key, page, fetched_at, body,
           CASE WHEN json_valid(body) THEN
                CASE WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.code') IN ('BIGINT', 'UBIGINT')
                     THEN TRY_CAST(json_extract_string(body, '$.code') AS INTEGER) END
           END AS code
    FROM api_payload
),
parsed AS (
    SELECT kind, request_key, page, fetched_at, body, code,
           CASE WHEN code IS NULL THEN 'corrupt' WHEN code = 0 THEN 'ok'
                WHEN code = -412 THEN 'throttled' WHEN code = -101 THEN 'logged_out'
                WHEN code = 12002 THEN 'comments_closed' ELSE 'error' END AS status,
           CASE WHEN code IS NOT NULL THEN coalesce(json_type(body, '$.data') = 'OBJECT', false)
                ELSE false END AS has_data
    FROM payload
),
listing_lists AS (
    SELECT request_key AS _source, page,
           CASE WHEN regexp_full_match(request_key, 'weekly#-?[0-9]+') THEN 0
                WHEN request_key = 'precious' THEN 1
                WHEN regexp_full_match(request_key, 'popular#-?[0-9]+') THEN 2
                WHEN regexp_full_match(request_key, 'ranking#-?[0-9]+') THEN 3 END AS grp,
           TRY_CAST(split_part(request_key, '#', 2) AS BIGINT) AS num,
           json_transform(json_extract(body, '$.data.list'), '[{"bvid":"VARCHAR","aid":"BIGINT"}]') AS items
    FROM parsed
    WHERE kind = 'listing' AND status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY request_key, page ORDER BY fetched_at DESC) = 1
),
popular_good AS (
    SELECT DISTINCT num FROM listing_lists WHERE grp = 2 AND len(items) > 0 AND num >= 1
),
popular_gap AS (
    SELECT min(n) AS gap
    FROM (SELECT num + 1 AS n FROM popular_good UNION ALL SELECT 1)
    WHERE n NOT IN (SELECT num FROM popular_good)
),
taken_lists AS (
    SELECT _source, page, grp, CASE grp WHEN 0 THEN -num WHEN 1 THEN 0 ELSE num END AS ord, items
    FROM listing_lists
    WHERE grp IS NOT NULL AND (grp = 1 OR num IS NOT NULL)
      AND (grp <> 2 OR (num >= 1 AND num < (SELECT gap FROM popular_gap)))
),
listing_items AS (
    SELECT _source, grp, ord, page, unnest(items) AS it, generate_subscripts(items, 1) AS pos
    FROM taken_lists
),
candidates AS (
    SELECT it.bvid AS bvid, it.aid AS aid, _source
    FROM listing_items
    WHERE it.bvid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY it.bvid ORDER BY grp, ord, page, pos) = 1
),
reply_pages AS (
    SELECT TRY_CAST(request_key AS BIGINT) AS aid, page, status, body
    FROM parsed
    WHERE kind = 'replies' AND regexp_full_match(request_key, '[+-]?[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY TRY_CAST(request_key AS BIGINT), page ORDER BY fetched_at DESC) = 1
),
good_reply_pages AS (
    SELECT aid, page, replies FROM (
        SELECT aid, page,
               json_transform(json_extract(body, '$.data.replies'),
                   '[{"rpid":"BIGINT","mid":"BIGINT","ctime":"BIGINT","like":"BIGINT","rcount":"BIGINT","content":{"message":"VARCHAR"},"member":{"uname":"VARCHAR","level_info":{"current_level":"INTEGER"}}}]') AS replies
        FROM reply_pages WHERE status = 'ok')
    WHERE len(replies) > 0 AND page BETWEEN 1 AND 50
),
reply_gaps AS (
    SELECT c.aid, min(c.n) AS gap
    FROM (SELECT aid, page + 1 AS n FROM good_reply_pages UNION ALL SELECT DISTINCT aid, 1 FROM good_reply_pages) c
    LEFT JOIN good_reply_pages g ON g.aid = c.aid AND g.page = c.n
    WHERE g.page IS NULL
    GROUP BY c.aid
),
replies_flat AS (
    SELECT aid, page, position, r.rpid AS rpid, r.mid AS uid, r.member.uname AS uname,
           r.member.level_info.current_level AS "level", r.ctime AS ctime, r."like" AS "like",
           coalesce(r.rcount, 0) AS rcount, r.content.message AS message
    FROM (SELECT g.aid, g.page, unnest(g.replies) AS r, generate_subscripts(g.replies, 1) - 1 AS position
          FROM good_reply_pages g JOIN reply_gaps f USING (aid) WHERE g.page < f.gap)
    WHERE r.rpid IS NOT NULL AND r.mid IS NOT NULL AND r.ctime IS NOT NULL AND r."like" IS NOT NULL
      AND r.content.message IS NOT NULL AND r.member.uname IS NOT NULL
      AND r.member.level_info.current_level IS NOT NULL
),
repaired AS (
    SELECT bvid, crawled_at, tid, status,
           CASE WHEN status = 'fixed' THEN coalesce(exact_category, range_category) ELSE category END AS category,
           CASE WHEN status = 'fixed' THEN coalesce(exact_sub, '未知子分区(tid=' || CAST(tid AS VARCHAR) || ')') ELSE tname END AS tname
    FROM (
        SELECT v.bvid, v.crawled_at, v.tid, v.category, v.tname, e.category AS exact_category,
               e.sub_category AS exact_sub, r.category AS range_category,
               CASE WHEN v.tid IS NULL THEN 'no_tid'
                    WHEN v.category IS NOT NULL AND v.category <> '' THEN 'already_set'
                    WHEN e.tid IS NOT NULL OR r.category IS NOT NULL THEN 'fixed' ELSE 'unknown_tid' END AS status
        FROM video_raw v
        LEFT JOIN tid_category e ON e.tid = v.tid
        LEFT JOIN (SELECT DISTINCT v2.tid, first(t.category ORDER BY t.lo, t.hi, t.category) OVER (PARTITION BY v2.tid) AS category
                   FROM (SELECT DISTINCT tid FROM video_raw) v2 JOIN tid_range t ON v2.tid >= t.lo AND v2.tid < t.hi) r
               ON r.tid = v.tid
    )
),
landed_details AS (
    SELECT fetched_at, json_transform(json_extract(body, '$.data'),
        '{"bvid":"VARCHAR","aid":"BIGINT","title":"VARCHAR","desc":"VARCHAR","pubdate":"BIGINT","duration":"INTEGER","owner":{"mid":"VARCHAR","name":"VARCHAR"},"stat":{"view":"BIGINT","like":"BIGINT","coin":"BIGINT","favorite":"BIGINT","share":"BIGINT","reply":"BIGINT","danmaku":"BIGINT"},"tname":"VARCHAR","tid":"INTEGER"}') AS d
    FROM parsed WHERE kind = 'detail' AND status = 'ok' AND has_data
),
landed_videos AS (
    SELECT d.bvid AS bvid, d.aid AS aid, d.tname AS category, d.title AS title, d."desc" AS "desc",
           d.pubdate AS pubdate, d.duration AS duration, d.owner AS owner, d.stat AS stat,
           d.tname AS tname, d.tid AS tid, c._source AS _source, l.fetched_at AS fetched_at
    FROM landed_details l LEFT JOIN candidates c ON c.bvid = l.d.bvid
    WHERE d.bvid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY d.bvid ORDER BY l.fetched_at DESC) = 1
),
new_landed AS (
    SELECT bvid, aid, title, stat."view" AS view_count, stat."like" AS like_count, stat.coin AS coin_count,
           stat.favorite AS favorite_count, stat."share" AS share_count
    FROM landed_videos
    WHERE bvid IS NOT NULL AND title IS NOT NULL AND coalesce(stat."view" > 0, false)
      AND bvid NOT IN (SELECT bvid FROM serving_videos)
),
new_comments AS (
    SELECT n.bvid, r.rpid, r."like" AS like_count,
           nullif(trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
               r.message,
               '^回复[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]*@[^\t-\r\x{1c}-\x{20}\x{85}\p{Z}:：]+[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]*[:：][\t-\r\x{1c}-\x{20}\x{85}\p{Z}]*', '', 'g'),
               '\[[^\[\]]{1,15}\]', '', 'g'),
               '(?:https?://|www\.)[^\t-\r\x{1c}-\x{20}\x{85}\p{Z}]*', '', 'g'),
               '@[\p{L}\p{N}_-]{1,30}', '', 'g'),
               '[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+', ' ', 'g')), '') AS message,
           r.page, r.position
    FROM replies_flat r JOIN new_landed n ON n.aid = r.aid
    WHERE r.page <= 15
),
new_analyzed AS (
    SELECT c.bvid, c.rpid, c.like_count, 2 * p.p - 1 AS sentiment_score, greatest(p.p, 1 - p.p) AS confidence
    FROM (SELECT * FROM new_comments WHERE length(message) BETWEEN 3 AND 500
          QUALIFY row_number() OVER (PARTITION BY bvid, message ORDER BY page, position) = 1) c
    JOIN probs_v2 p USING (rpid)
),
new_quality AS (
    SELECT n.bvid, coalesce(q.comment_count_used, 0) AS comment_count_used,
           coalesce(q.quality_q, 0.5e0) AS quality_q
    FROM new_landed n LEFT JOIN (
        SELECT bvid, comment_count_used,
               least(greatest(0.5e0 / (1 + exp(-2 * s_score)) + 0.25e0 * c_score + 0.25e0 * d_score, 0), 1) AS quality_q
        FROM (SELECT bvid,
                     CASE WHEN sum(ln(1 + coalesce(like_count, 0))) > 1e-9
                          THEN sum(ln(1 + coalesce(like_count, 0)) * sentiment_score) / sum(ln(1 + coalesce(like_count, 0)))
                          ELSE 0.0e0 END AS s_score,
                     least(greatest(1 - coalesce(stddev_pop(sentiment_score), 0), 0), 1) AS c_score,
                     avg(CASE WHEN confidence > 0.7e0 THEN 1.0e0 ELSE 0.0e0 END) AS d_score,
                     count(rpid) AS comment_count_used
              FROM new_analyzed GROUP BY bvid)) q USING (bvid)
),
frozen_bounds AS (
    SELECT min(ln(1 + greatest(view_count, 1))) AS lo_view, max(ln(1 + greatest(view_count, 1))) AS hi_view,
           min(ln(1 + greatest(like_count, 1))) AS lo_like, max(ln(1 + greatest(like_count, 1))) AS hi_like,
           min(ln(1 + greatest(coin_count, 1))) AS lo_coin, max(ln(1 + greatest(coin_count, 1))) AS hi_coin,
           min(ln(1 + greatest(favorite_count, 1))) AS lo_favorite, max(ln(1 + greatest(favorite_count, 1))) AS hi_favorite,
           min(ln(1 + greatest(share_count, 1))) AS lo_share, max(ln(1 + greatest(share_count, 1))) AS hi_share
    FROM serving_videos
),
new_norms AS (
    SELECT n.bvid, q.comment_count_used, q.quality_q AS qq,
           CASE WHEN hi_view - lo_view > 1e-9 THEN least(greatest((ln(1 + coalesce(view_count, 0)) - lo_view) / (hi_view - lo_view), 0), 1) ELSE 0 END AS n_view,
           CASE WHEN hi_like - lo_like > 1e-9 THEN least(greatest((ln(1 + coalesce(like_count, 0)) - lo_like) / (hi_like - lo_like), 0), 1) ELSE 0 END AS n_like,
           CASE WHEN hi_coin - lo_coin > 1e-9 THEN least(greatest((ln(1 + coalesce(coin_count, 0)) - lo_coin) / (hi_coin - lo_coin), 0), 1) ELSE 0 END AS n_coin,
           CASE WHEN hi_favorite - lo_favorite > 1e-9 THEN least(greatest((ln(1 + coalesce(favorite_count, 0)) - lo_favorite) / (hi_favorite - lo_favorite), 0), 1) ELSE 0 END AS n_favorite,
           CASE WHEN hi_share - lo_share > 1e-9 THEN least(greatest((ln(1 + coalesce(share_count, 0)) - lo_share) / (hi_share - lo_share), 0), 1) ELSE 0 END AS n_share
    FROM new_landed n JOIN new_quality q USING (bvid) CROSS JOIN frozen_bounds
),
frozen_scores AS (
    SELECT bvid, comment_count_used, qq AS quality_q,
           0.30e0 * n_view + 0.25e0 * n_like + 0.20e0 * n_coin + 0.15e0 * n_favorite + 0.10e0 * n_share AS score_static,
           (0.30e0 * (1 - 0.30e0 * qq) * n_view + 0.25e0 * (1 + 0.10e0 * qq) * n_like
            + 0.20e0 * (1 + 0.20e0 * qq) * n_coin + 0.15e0 * (1 + 0.15e0 * qq) * n_favorite
            + 0.10e0 * (1 + 0.15e0 * qq) * n_share + 0.20e0 * qq * qq)
           / (0.30e0 * (1 - 0.30e0 * qq) + 0.25e0 * (1 + 0.10e0 * qq) + 0.20e0 * (1 + 0.20e0 * qq)
              + 0.15e0 * (1 + 0.15e0 * qq) + 0.10e0 * (1 + 0.15e0 * qq) + 0.20e0 * qq) AS score_dynamic
    FROM new_norms
)
