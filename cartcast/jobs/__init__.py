"""Batch jobs. Each reads `Tables`, writes to an output folder, and can be rerun after an
interruption without creating duplicates.

Training, scoring and monitoring all start by aggregating events per user and product. When running
several of them, materialize the result of `aggregate_pairs` once and pass it as `pairs`.
"""
