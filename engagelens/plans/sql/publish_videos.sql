SELECT * FROM serving_videos
