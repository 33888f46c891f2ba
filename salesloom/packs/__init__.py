"""The three report packs (business, joined, analytics) and the job that publishes them.

Each report requires only the dimensions that it selects or filters on to exist. Orders of every
status are included, returns are not deducted from revenue, and string comparisons are exact. All
rankings sort nulls last and break ties by the lower id, so results are deterministic.
"""
