"""Schedulable batch jobs that combine operators and write to a warehouse.

Every job takes its run date as an argument and is safe to rerun after a failure.
"""
