"""Training-data operators: filters, deduplication, tokens and mixing of text.

Each module holds one operator with its general interface and the job that
applies it to the stored tables. Nothing else in the library imports this
subpackage.
"""
