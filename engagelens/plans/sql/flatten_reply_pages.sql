SELECT aid, page, CAST(position AS INTEGER) AS position, rpid, uid, uname, "level", ctime, "like", rcount, message
FROM replies_flat
