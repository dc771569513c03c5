"""Spark jobs for a retail and billing business.

Three families of jobs share this package:

* sales: clean and enrich exported sales lines, load monthly state targets and
  answer revenue, target, growth, margin, repeat-purchase, delivery and forecast
  indicators;
* payments: check daily payment files, annotate every line with the rules it
  breaks, route each run date to the collections table (weekdays) or to the
  archive (weekends), in batch or as a file stream;
* users: page through a users API, split nested user records into four tables
  and compute four audience indicators.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions; ``balcao.plans`` wires them to tables and sinks.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
