"""Structured Streaming jobs.

Each run processes the files that have arrived since the last run with the same ``output_dir``,
updates its stored tables and returns their current contents.
"""
