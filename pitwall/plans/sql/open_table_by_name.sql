-- The drivers table as stored.
SELECT * FROM drivers
