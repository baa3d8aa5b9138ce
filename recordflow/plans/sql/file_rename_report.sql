-- Vanished and new paths of each pair of snapshots that match one to one in length and mtime.
WITH l AS (SELECT DISTINCT snapshot_id, taken_at, path, length, mtime FROM file_listings),
s AS (SELECT snapshot_id AS f, lead(snapshot_id) OVER (ORDER BY t, snapshot_id) AS t
      FROM (SELECT snapshot_id, min(taken_at) AS t FROM l GROUP BY 1)),
gone AS (SELECT s.f, s.t, l.path, l.length, l.mtime FROM s JOIN l ON l.snapshot_id = s.f
         WHERE s.t IS NOT NULL AND NOT EXISTS (SELECT 1 FROM l x WHERE x.snapshot_id = s.t AND x.path = l.path)),
fresh AS (SELECT s.f, s.t, l.path, l.length, l.mtime FROM s JOIN l ON l.snapshot_id = s.t
          WHERE NOT EXISTS (SELECT 1 FROM l x WHERE x.snapshot_id = s.f AND x.path = l.path)),
single AS (SELECT f, t, length, mtime FROM (SELECT * FROM gone UNION ALL SELECT * FROM fresh)
           GROUP BY ALL HAVING count(*) = 2)
SELECT f::INTEGER AS from_snapshot, t::INTEGER AS to_snapshot, gone.path AS old_path, fresh.path AS new_path, length
FROM gone JOIN fresh USING (f, t, length, mtime) JOIN single USING (f, t, length, mtime)
