"""Batch jobs that load landed data into a store.

Each job processes any number of runs in a single pass. All writes are idempotent, so an interrupted job
can be resumed by rerunning it, and runs can be loaded in any order.
"""
