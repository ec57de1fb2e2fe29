-- Every simple chain between roster members of at most one hop beyond the shortest.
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
  SELECT DISTINCT a.driverId AS source, b.driverId AS target
  FROM members a JOIN members b ON a.rosterId = b.rosterId AND a.driverId <> b.driverId
  WHERE a.driverId IN (SELECT driverId FROM edges) AND b.driverId IN (SELECT driverId FROM edges)
),
gdist(source, node, hops) USING KEY (source, node) AS (
  SELECT DISTINCT source, source, 0 FROM pairs
  UNION
  SELECT d.source, e.rivalId, d.hops + 1 FROM gdist d JOIN edges e ON e.driverId = d.node
  LEFT JOIN recurring.gdist seen ON seen.source = d.source AND seen.node = e.rivalId
  WHERE seen.node IS NULL
),
bound AS (
  SELECT p.source, p.target, g.hops + 1 AS maxhops
  FROM pairs p JOIN gdist g ON g.source = p.source AND g.node = p.target
),
walk(source, target, node, path, hops) AS (
  SELECT source, target, source, CAST([] AS BIGINT[]), 0 FROM bound
  UNION ALL
  SELECT w.source, w.target, e.rivalId, list_append(w.path, e.rivalId), w.hops + 1
  FROM walk w
  JOIN bound b ON b.source = w.source AND b.target = w.target
  JOIN edges e ON e.driverId = w.node
  WHERE w.node <> w.target AND w.hops < b.maxhops
    AND e.rivalId <> w.source AND NOT list_contains(w.path, e.rivalId)
)
SELECT source, target, path, CAST(hops AS INTEGER) AS hops FROM walk WHERE node = target AND hops > 0
