"""closebell: a Spark-native engine that turns timestamped financial news into
one row of sentiment features per exchange trading session.

Layout:

* ``closebell.functions`` - column expressions (JSON metadata, timestamps, text,
  keywords, sentiment); everything stays inside the JVM and whole-stage codegen.
* ``closebell.operators`` - ``DataFrame -> DataFrame`` transforms (cleaning,
  relevance, scoring, sessions, features, reports).
* ``closebell.sources`` - the feed, the closure calendar and the stored stages
  (``news_raw``, ``news_scored``, the daily CSV, quarantine and coverage tables).
* ``closebell.plans`` - the runnable jobs: ingest, corrections, scoring, daily features,
  coverage, full refresh and the end-to-end run.
* ``closebell.streaming`` - resumable file-stream ingest and micro-batch scoring.
"""

__version__ = "0.1.0"
