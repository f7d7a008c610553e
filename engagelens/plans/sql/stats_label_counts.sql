SELECT sentiment_label, count(*) AS n FROM serving_comments GROUP BY sentiment_label
