-- Lap feed problems per lap key.
WITH per_key AS (
  SELECT raceId, driverId, lap, count(*) AS rows,
         count(DISTINCT coalesce(CAST(milliseconds AS BIGINT), -4611686018427387904)) AS vals,
         bool_or(milliseconds IS NULL) AS nulltime
  FROM lap_times GROUP BY raceId, driverId, lap
),
copies AS (
  SELECT DISTINCT raceId, driverId, lap FROM (
    SELECT raceId, driverId, lap, count(*) AS n
    FROM lap_times GROUP BY raceId, driverId, lap, position, time, milliseconds, recordedAt
  ) WHERE n > 1
),
entry AS (SELECT raceId, driverId, max(laps) AS maxlaps FROM race_results GROUP BY raceId, driverId),
flagged AS (
  SELECT k.*, e.maxlaps, (c.raceId IS NOT NULL) AS repeated
  FROM per_key k
  LEFT JOIN entry e ON e.raceId = k.raceId AND e.driverId = k.driverId
  LEFT JOIN copies c ON c.raceId = k.raceId AND c.driverId = k.driverId AND c.lap = k.lap
)
SELECT raceId, driverId, lap, 'repeated' AS issue, rows FROM flagged WHERE repeated
UNION ALL SELECT raceId, driverId, lap, 'corrected', rows FROM flagged WHERE vals > 1
UNION ALL SELECT raceId, driverId, lap, 'beyond_laps', rows FROM flagged WHERE maxlaps IS NOT NULL AND lap > maxlaps
UNION ALL SELECT raceId, driverId, lap, 'no_entry', rows FROM flagged WHERE maxlaps IS NULL
UNION ALL SELECT raceId, driverId, lap, 'null_time', rows FROM flagged WHERE nulltime
