-- Roster pairs whose two rounded comparison directions are not opposites.
WITH RECURSIVE entries AS (
  SELECT raceId, constructorId, driverId, min(laps) AS ownLaps
  FROM race_results WHERE constructorId IS NOT NULL
  GROUP BY raceId, constructorId, driverId HAVING count(*) = 1
),
cutoffs AS (
  SELECT raceId, constructorId, driverId,
         CAST(min(ownLaps) OVER (PARTITION BY raceId, constructorId) AS INTEGER) AS laps
  FROM entries
), times AS (
  SELECT c.raceId, c.constructorId, c.driverId, c.laps,
         CAST(sum(l.milliseconds) AS BIGINT) AS comparableRaceTimeMillis
  FROM cutoffs c JOIN lap_times l ON l.raceId = c.raceId AND l.driverId = c.driverId AND l.lap <= c.laps
  GROUP BY c.raceId, c.constructorId, c.driverId, c.laps
), rivals AS (
  SELECT a.raceId, a.constructorId, a.driverId, b.driverId AS rivalId,
         CAST(a.comparableRaceTimeMillis - b.comparableRaceTimeMillis AS BIGINT) AS deltaToTeammateMillis,
         a.laps
  FROM times a JOIN times b
    ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId <> b.driverId
), edges AS (
  SELECT driverId, rivalId, CAST(sum(laps) AS BIGINT) AS laps,
         sum(deltaToTeammateMillis) / sum(laps) AS deltaPerLap
  FROM rivals GROUP BY driverId, rivalId
),
members AS (SELECT DISTINCT rosterId, driverId FROM rosters),
pairs AS (
  SELECT DISTINCT a.driverId AS source, b.driverId AS target, 1 AS k
  FROM members a JOIN members b ON a.rosterId = b.rosterId AND a.driverId <> b.driverId
  WHERE a.driverId IN (SELECT driverId FROM edges) AND b.driverId IN (SELECT driverId FROM edges)
),
span AS (SELECT source, target, max(k) AS kmax FROM pairs WHERE source <> target GROUP BY source, target),
gdist(source, node, hops) USING KEY (source, node) AS (
  SELECT DISTINCT source, source, 0 FROM span
  UNION
  SELECT d.source, e.rivalId, d.hops + 1 FROM gdist d JOIN edges e ON e.driverId = d.node
  LEFT JOIN recurring.gdist seen ON seen.source = d.source AND seen.node = e.rivalId
  WHERE seen.node IS NULL
),
bound AS (
  SELECT s.source, s.target, g.hops AS d, g.hops + s.kmax - 1 AS maxwalk
  FROM span s JOIN gdist g ON g.source = s.source AND g.node = s.target
),
banned AS (
  SELECT source, target, target AS node FROM bound
  UNION
  SELECT b.source, b.target, e.driverId FROM bound b JOIN edges e ON e.rivalId = b.target
  WHERE e.driverId <> b.source
),
pdist(source, target, node, hops) USING KEY (source, target, node) AS (
  SELECT source, target, source, 0 FROM bound
  UNION
  SELECT d.source, d.target, e.rivalId, d.hops + 1
  FROM pdist d
  JOIN bound bd ON bd.source = d.source AND bd.target = d.target
  JOIN edges e ON e.driverId = d.node
  LEFT JOIN banned x ON x.source = d.source AND x.target = d.target AND x.node = d.node
  LEFT JOIN recurring.pdist seen ON seen.source = d.source AND seen.target = d.target AND seen.node = e.rivalId
  WHERE x.node IS NULL AND seen.node IS NULL AND d.hops < bd.maxwalk
),
walk(source, target, node, path, hops, delta, weight) AS (
  SELECT source, target, source, CAST([] AS BIGINT[]), 0, CAST(0.0 AS DOUBLE), CAST(NULL AS BIGINT) FROM bound
  UNION ALL
  SELECT w.source, w.target, e.rivalId, list_append(w.path, e.rivalId), w.hops + 1,
         w.delta + e.deltaPerLap,
         CASE WHEN w.weight IS NULL OR e.laps < w.weight THEN e.laps ELSE w.weight END
  FROM walk w
  JOIN bound bd ON bd.source = w.source AND bd.target = w.target
  JOIN edges e ON e.driverId = w.node
  JOIN pdist pd ON pd.source = w.source AND pd.target = w.target AND pd.node = e.rivalId AND pd.hops = w.hops + 1
  LEFT JOIN banned x ON x.source = w.source AND x.target = w.target AND x.node = w.node
  WHERE x.node IS NULL AND e.rivalId <> w.target AND w.hops + 1 <= bd.maxwalk
),
chains AS (
  SELECT w.source, w.target, list_append(w.path, w.target) AS path, w.hops + 1 AS hops, bd.d,
         w.delta + e.deltaPerLap AS delta,
         CASE WHEN w.weight IS NULL OR e.laps < w.weight THEN e.laps ELSE w.weight END AS weight
  FROM walk w
  JOIN bound bd ON bd.source = w.source AND bd.target = w.target
  JOIN edges e ON e.driverId = w.node AND e.rivalId = w.target
),
compared AS (
  SELECT p.source, p.target, p.k,
         sum(c.delta * c.weight) FILTER (WHERE c.delta IS NOT NULL)
           / sum(c.weight) FILTER (WHERE c.delta IS NOT NULL) AS delta
  FROM pairs p JOIN chains c ON c.source = p.source AND c.target = p.target AND c.hops <= c.d + p.k
  GROUP BY p.source, p.target, p.k
),
matrix AS (
  SELECT a.rosterId, a.driverId AS source, b.driverId AS target, round(c.delta, 4) AS c
  FROM members a JOIN members b ON a.rosterId = b.rosterId AND a.driverId <> b.driverId
  JOIN compared c ON c.source = a.driverId AND c.target = b.driverId
  WHERE c.delta IS NOT NULL
)
SELECT x.rosterId, x.source AS driverA, x.target AS driverB, x.c AS deltaAB, y.c AS deltaBA,
       (x.c > 0 AND y.c > 0) OR (x.c < 0 AND y.c < 0) AS sameSign
FROM matrix x JOIN matrix y ON y.rosterId = x.rosterId AND y.source = x.target AND y.target = x.source
WHERE x.source < x.target AND x.c <> -y.c
