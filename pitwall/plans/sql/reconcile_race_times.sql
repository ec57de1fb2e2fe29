WITH newest AS (
    SELECT raceId, driverId, lap, max(recordedAt) AS recordedAt FROM lap_times GROUP BY raceId, driverId, lap
), timed AS (
    SELECT DISTINCT raceId, driverId, lap, milliseconds FROM lap_times JOIN newest USING (raceId, driverId, lap, recordedAt)
), sums AS (
    SELECT r.resultId, sum(t.milliseconds) AS lapMillis, count(t.milliseconds) AS found
    FROM race_results r JOIN timed t ON t.raceId = r.raceId AND t.driverId = r.driverId AND t.lap BETWEEN 1 AND r.laps
    GROUP BY r.resultId
), starts AS (
    SELECT resultId, raceId, driverId, laps,
           CASE WHEN regexp_full_match(milliseconds, '[0-9]{1,18}') THEN CAST(milliseconds AS BIGINT) END AS archivedMillis
    FROM race_results
)
SELECT resultId, raceId, driverId, archivedMillis, CAST(lapMillis AS BIGINT) AS lapMillis,
       CAST(greatest(laps, 0) - coalesce(found, 0) AS BIGINT) AS missingLaps,
       CAST(lapMillis - archivedMillis AS BIGINT) AS differenceMillis
FROM starts LEFT JOIN sums USING (resultId)
