SELECT * FROM clean_videos
