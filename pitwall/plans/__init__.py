"""Jobs: read named tables from a data folder, run operators, write results.

Every job takes the SparkSession and the folder holding the tables. Jobs that
write take an output folder; when none is given they use a fresh folder under
the session's shared checkpoint folder.
"""
