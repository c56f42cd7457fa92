"""Streaming jobs that incrementally update the store's tables from landed data.

Each call processes the data that has landed since the previous call and then returns, so it works
with any scheduler. Corrections can arrive weeks late and must still be applied, so no job sets a
watermark. Instead, each micro-batch is merged into its target table with an idempotent,
order-independent rule. This also makes a batch safe to replay after a failure.
"""
