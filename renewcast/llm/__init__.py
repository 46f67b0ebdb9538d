"""Operators that clean, deduplicate, mix and encode text corpora.

Each module holds one operator with a general interface, and the job that runs it
over a folder of exports and returns one row per document or page.
"""
