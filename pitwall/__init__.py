"""pitwall: rank racing drivers from teammate lap-time comparisons, on Spark.

The chain runs as DataFrame operators:

    race_results + lap_times
        -> accepted entries and team cutoffs          (operators.entries)
        -> comparable race times and teammate deltas  (operators.deltas)
        -> the teammate edge table                    (operators.deltas)
        -> chains of teammates and their comparison   (operators.chains)
        -> seeded comparator sorts and mean positions (operators.ranking)

Jobs that read named tables from a data folder and write results live in
``pitwall.plans``; incremental and streaming variants live in
``pitwall.streaming``; CSV and Parquet input/output in ``pitwall.sources``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
