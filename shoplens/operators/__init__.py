"""DataFrame-to-DataFrame building blocks of the reports.

Most operators take optional ``keys``: extra grouping columns such as
``task_id``, so that one plan computes a report for many tasks at once.
"""
