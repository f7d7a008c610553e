SELECT bvid, aid, _source FROM candidates
