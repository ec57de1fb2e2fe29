-- Results rows the edge build rejects.
SELECT resultId, raceId, driverId, constructorId,
       CASE WHEN constructorId IS NULL THEN 'null_constructor' ELSE 'repeated_entry' END AS reason
FROM (
  SELECT *, count(*) OVER (PARTITION BY raceId, constructorId, driverId) AS n FROM race_results
)
WHERE constructorId IS NULL OR n > 1
