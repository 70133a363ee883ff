"""shoplens: clickstream analytics for an online shop, written as Spark jobs.

Batch reports over the user action log (session shares, session samples,
category rankings, page conversion), ad-click reports over the click log
(fraud blacklist, running totals, top ads, the last hour of clicks) and
their Structured Streaming forms.

Subpackages:

* ``functions``  column expressions shared by all jobs (time parsing, id
  lists, percentages, JSON rendering, keyword normalisation)
* ``sources``    table readers, the action and click-log parsers, task
  parameters and the sinks (tables, JDBC, keyed serving views)
* ``operators``  DataFrame-to-DataFrame building blocks of the reports
* ``plans``      the named reports as jobs taking ``(spark, base_dir)``
* ``streaming``  the streaming ad pipeline and its stateful blacklist
"""

from shoplens.session import build_session, use_utc, work_dir

__all__ = ["build_session", "use_utc", "work_dir"]
