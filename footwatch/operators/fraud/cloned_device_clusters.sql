WITH RECURSIVE links AS (
    SELECT DISTINCT a.uid, b.uid AS other FROM trails a JOIN trails b USING (steps)
    WHERE a.uid <> b.uid
),
reachable AS (
    SELECT uid, other FROM links
    UNION
    SELECT r.uid, l.other FROM reachable r JOIN links l ON l.uid = r.other
)
SELECT uid, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY uid
