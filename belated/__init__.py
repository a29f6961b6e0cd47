"""belated: late-arriving app-event analytics on Spark.

Raw app events land in one batch per arrival day and may describe events up to
30 days old.  This package turns them into two reports:

* the feature report (``event_count``): how often each cosmetic product was
  tried on, captured and saved per event day, with totals over every
  combination of country, OS, feature and product;
* the user report (``active_users``): daily and weekly active and new devices.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst prunes, pushes down and fuses them.  I/O lives in
``belated.sources``, whole jobs in ``belated.plans`` and ``belated.jobs``, and
continuous maintenance in ``belated.streaming``.
"""

__version__ = "0.1.0"
