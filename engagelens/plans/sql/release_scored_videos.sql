SELECT v.bvid, v.aid, v.category, v.title, v."desc", v.tname, v.tid, v.duration, v.pubdate, v.view_count, v.like_count,
       v.coin_count, v.favorite_count, v.share_count, v.reply_count, v.danmaku_count,
       s.s_score AS S, s.c_score AS C, s.d_score AS D, s.quality_q AS Q, s.comment_count_used,
       n.n_view AS norm_view, n.n_like AS norm_like, n.n_coin AS norm_coin, n.n_favorite AS norm_fav,
       n.n_share AS norm_share, s.score_static, s.score_dynamic, s.rank_static, s.rank_dynamic,
       s.rank_static - s.rank_dynamic AS rank_change,
       'UP_' || substring(sha256(CAST(v.owner_uid AS VARCHAR)), 1, 8) AS owner_anon
FROM clean_videos v JOIN norms n USING (bvid) JOIN scored s USING (bvid)
