-- race_results unchanged.
SELECT * FROM race_results
