"""Algorithms on the friendship graph, implemented as DataFrame joins and aggregations.

Iterative jobs checkpoint their state to shared scratch storage every few iterations, so losing an executor
costs at most those iterations. Each job deletes its intermediate tables and keeps only its result.
"""
