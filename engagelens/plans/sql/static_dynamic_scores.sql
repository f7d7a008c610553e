SELECT bvid, quality_q, score_static, score_dynamic FROM scores
