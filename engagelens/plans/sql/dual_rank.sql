SELECT bvid, rank_static, rank_dynamic, rank_static - rank_dynamic AS rank_change FROM scored
