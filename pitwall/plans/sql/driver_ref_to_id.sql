-- Every distinct requested label with the smallest driverId carrying it exactly.
WITH labels AS (SELECT fromRef AS driverRef FROM comparison_requests UNION SELECT toRef FROM comparison_requests)
SELECT l.driverRef, (SELECT min(driverId) FROM drivers d WHERE d.driverRef = l.driverRef) AS driverId
FROM labels l
