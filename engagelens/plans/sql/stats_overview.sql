SELECT (SELECT count(*) FROM serving_videos) AS total_videos,
       (SELECT count(*) FROM serving_comments) AS total_comments,
       (SELECT count(DISTINCT category) FROM serving_videos) AS total_categories,
       (SELECT avg(quality_q) FROM serving_scores) AS avg_q,
       (SELECT avg(view_count) FROM serving_videos) AS avg_view
