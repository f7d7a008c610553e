SELECT f.bvid,
       1 + (SELECT count(*) FROM scored s WHERE s.score_static > f.score_static) AS est_rank_static,
       1 + (SELECT count(*) FROM scored s WHERE s.score_dynamic > f.score_dynamic) AS est_rank_dynamic
FROM frozen_scores f
