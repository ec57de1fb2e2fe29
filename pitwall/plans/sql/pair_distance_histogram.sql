-- Per roster, how many ordered member pairs lie 1, 2, 3, ... links apart (NULL: no path).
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
members AS (
  SELECT DISTINCT rosterId, driverId FROM rosters
  WHERE driverId IN (SELECT driverId FROM edges)
),
pairs AS (
  SELECT a.rosterId, a.driverId AS source, b.driverId AS target
  FROM members a JOIN members b ON a.rosterId = b.rosterId AND a.driverId <> b.driverId
),
dist(source, node, hops) USING KEY (source, node) AS (
  SELECT DISTINCT source, source, 0 FROM pairs
  UNION
  SELECT d.source, e.rivalId, d.hops + 1 FROM dist d JOIN edges e ON e.driverId = d.node
  LEFT JOIN recurring.dist seen ON seen.source = d.source AND seen.node = e.rivalId
  WHERE seen.node IS NULL
)
SELECT p.rosterId, CAST(d.hops AS INTEGER) AS hops, count(*) AS pairs
FROM pairs p LEFT JOIN dist d ON d.source = p.source AND d.node = p.target
GROUP BY p.rosterId, d.hops
