"""Incremental updates to stored tables without a full rebuild.

Each step writes to a `Lake` but leaves the commit to the caller, so several steps can become
visible to readers atomically. Steps are idempotent: rerunning with the same input has no effect.
"""
