SELECT v.bvid, r.aid,
       list(struct_pack(rpid := CAST(r.rpid AS VARCHAR), uid := CAST(r.uid AS VARCHAR), uname := r.uname,
                        "level" := r."level", ctime := r.ctime, "like" := r."like", rcount := r.rcount,
                        message := r.message) ORDER BY r.page, r.position) AS comments
FROM replies_flat r JOIN landed_videos v ON v.aid = r.aid
GROUP BY v.bvid, r.aid
