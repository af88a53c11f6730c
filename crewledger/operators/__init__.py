"""Domain-independent DataFrame operators.

They are designed for skewed tables in which one key may hold a third of all rows. Window partitions
and arrays are bounded in size, usually by first aggregating a hot key to one row per calendar day.
Joins on unaggregated rows can be salted and split by adaptive query execution (AQE).
"""
