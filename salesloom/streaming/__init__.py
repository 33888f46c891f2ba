"""Streaming jobs that incrementally update tables as files arrive.

These jobs accept arbitrarily late data, so a watermark cannot bound a state store. They keep their
state in their output tables instead. Each micro-batch is pre-aggregated by key and then merged with
only the stored rows that it can affect.
"""
