"""DataFrame-to-DataFrame transformations. Operators never modify stored tables.

Staging data grows with the number of locations and may be heavily skewed by run, county, date or
location. Operators therefore aggregate before joining or sorting, and only use window functions over
partitions whose size is bounded by the calendar or the run ledger.
"""
