"""Analytics over multi-sport competition records on PySpark.

See ``podium.jobs`` for runnable jobs and ``podium.plans`` for the plan functions.
"""
