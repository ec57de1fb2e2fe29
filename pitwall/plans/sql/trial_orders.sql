-- The seeded starting order of every roster in each of 100,000 trials (seed 42).
WITH members AS (SELECT DISTINCT rosterId, driverId FROM rosters)
SELECT m.rosterId, CAST(t.trial AS INTEGER) AS trial,
       list(m.driverId ORDER BY md5('42:' || CAST(t.trial AS VARCHAR) || ':' || CAST(m.driverId AS VARCHAR)), m.driverId)
         AS ordering
FROM members m, range(100000) t(trial)
GROUP BY m.rosterId, t.trial
