"""cardwash: Spark jobs that clean, profile, monitor and score card transactions.

The library is a set of plain functions over DataFrames:

* ``cardwash.functions``  - Column expressions (parsing raw text, repairing
  overflowing clock fields, file-name keys, validity rules, keyed tokens).
* ``cardwash.operators``  - DataFrame -> DataFrame steps (casting, deduplication,
  fill profiles, filling, features, model metrics, feedback).
* ``cardwash.sources``    - readers and writers (raw CSV, object listings,
  profile stores, versioned tables, the prediction log).
* ``cardwash.plans``      - the jobs and reports, each a function of
  ``(spark, data_dir)`` over the tables stored in ``data_dir``.
* ``cardwash.streaming``  - Structured Streaming jobs over the live topic.

Nothing runs at import time; no function calls an action unless it is a job
that writes its output.
"""

__version__ = "0.1.0"
