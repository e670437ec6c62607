"""Batch jobs that validate their inputs, process them and write the results to a given path."""
