-- Every distinct roster driverId with its smallest driverRef.
SELECT r.driverId, (SELECT min(driverRef) FROM drivers d WHERE d.driverId = r.driverId) AS driverRef
FROM (SELECT DISTINCT driverId FROM rosters) r
