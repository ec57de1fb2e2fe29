-- Every ordered pair of different drivers entered by one team in one race.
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
SELECT a.raceId, a.constructorId, a.driverId, b.driverId AS rivalId
FROM entries a JOIN entries b
  ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId <> b.driverId
