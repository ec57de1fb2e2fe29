-- Every driverId row of drivers.
SELECT driverId FROM drivers
