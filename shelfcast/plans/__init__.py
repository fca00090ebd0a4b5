"""Batch jobs.

A job takes a session and the folder of input tables, and returns its result as a DataFrame. Jobs that store
something also take ``output_dir``; without one they write to a scratch folder that ends with the application.
"""
