"""Structured Streaming form of the ad-click reports.

The pipeline is a chain of queries, each with its own checkpoint:

``ingest``   ad log records -> de-duplicated typed clicks + rejects
``judge``    clicks -> judged clicks (stateful blacklist) + blacklist table
``totals``   judged clicks -> running totals view and the top-3 ads view
``counters`` judged clicks -> running fraud counters view
``last_hour`` clicks -> 20-second panes -> last-hour JSON view

Tables between queries are written one version per micro-batch and never
rewritten once committed, so a downstream query never reads a batch twice;
serving views are merged on read (see ``shoplens.sources.sinks``).
"""
