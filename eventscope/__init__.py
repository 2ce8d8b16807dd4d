"""eventscope: event-time analytics on clickstreams, web access logs, logins and orders.

Every job is a chain of DataFrame transformations, so Catalyst plans it and the
work runs on the executors: raw lines are validated and typed with column
expressions, sliding windows are counted with pre-aggregation per slide, top-N
rankings use ``row_number`` (which Spark turns into a two-sided group limit),
and event-sequence patterns (timer drains, strict/relaxed followed-by) are
ordered window expressions over key and time bucket.
"""

__version__ = "0.1.0"
