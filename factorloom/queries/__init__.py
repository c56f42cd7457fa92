"""Predefined queries, each a function of ``(spark, data)``.

`data` is either a landing directory, whose archive is analysed with the default settings, or a
`market.Market` that specifies a refreshed store and custom settings. Queries write only to a
scratch store; the jobs in `factorloom.plans` and `factorloom.streaming` write to a persistent one.
"""
