"""Incremental and streaming maintenance of laps, edges, answers and rankings.

Every streaming job uses Structured Streaming with a checkpoint folder and a
``foreachBatch`` sink that writes the micro-batch under its batch id. A batch
replayed after a restart overwrites its own output instead of adding to it, so
nothing is lost or counted twice. Whole results that change with each batch are
written as numbered versions; readers take the newest complete one.
"""
