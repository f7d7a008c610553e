SELECT category, CAST(count(*) AS BIGINT) AS n,
       list(struct_pack(quality_q := quality_q, rank_change := rank_change, title := title, bvid := bvid)
            ORDER BY quality_q NULLS FIRST, rank_change NULLS FIRST, title NULLS FIRST, bvid NULLS FIRST) AS points
FROM (SELECT v.category, s.quality_q, s.rank_change, v.title, v.bvid
      FROM serving_videos v JOIN serving_scores s USING (bvid)
      ORDER BY s.score_dynamic DESC, v.bvid LIMIT 1000)
GROUP BY category
