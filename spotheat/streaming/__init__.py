"""Structured Streaming jobs that incrementally update warehouse tables.

Every job produces the same results regardless of batch boundaries and arrival order, and none drops
late data. That rules out watermarks, so state that grows with the number of locations is stored in
partitioned tables rather than executor memory. Each batch reads only the partitions it affects.
"""
