-- Each accepted entry with the fewest laps of any member of its team in that race.
WITH entries AS (
  SELECT raceId, constructorId, driverId, min(laps) AS ownLaps
  FROM race_results WHERE constructorId IS NOT NULL
  GROUP BY raceId, constructorId, driverId HAVING count(*) = 1
),
cutoffs AS (
  SELECT raceId, constructorId, driverId,
         CAST(min(ownLaps) OVER (PARTITION BY raceId, constructorId) AS INTEGER) AS laps
  FROM entries
)
SELECT raceId, constructorId, driverId, laps FROM cutoffs
