SELECT bvid, comment_count_used, quality_q, score_static, score_dynamic FROM frozen_scores
