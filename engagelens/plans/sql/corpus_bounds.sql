SELECT 'view' AS metric, lo_view AS lo, hi_view AS hi FROM bounds
UNION ALL SELECT 'like', lo_like, hi_like FROM bounds
UNION ALL SELECT 'coin', lo_coin, hi_coin FROM bounds
UNION ALL SELECT 'favorite', lo_favorite, hi_favorite FROM bounds
UNION ALL SELECT 'share', lo_share, hi_share FROM bounds
