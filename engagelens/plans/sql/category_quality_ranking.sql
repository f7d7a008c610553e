SELECT v.category, avg(s.quality_q) AS avg_q, count(*) AS n_videos
FROM scored s JOIN clean_videos v USING (bvid) GROUP BY v.category
