-- Each entry's summed lap times over the laps its whole team completed.
WITH entries AS (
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
)
SELECT raceId, constructorId, driverId, laps, comparableRaceTimeMillis FROM times
