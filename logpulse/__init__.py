"""logpulse: web-access-log analytics on Spark tables and streams.

The package turns raw web access logs, their live line feed, and the
telemetry of the streaming applications that process them into tables:

* ``functions``  - Column -> Column building blocks (request parsing,
  timestamps written in the log, strict number casts, JSON log lines).
* ``operators``  - DataFrame -> DataFrame transforms (binding and
  quarantine, content-page traffic, event-time windows, approximate
  aggregates, listener telemetry, metric registries and metric lines).
* ``sources``    - batch and streaming readers (JSON directories, replayed
  log files, queued datasets, constant streams, sockets, stored tables).
* ``streaming``  - running streams to completion, idempotent sinks,
  listener event capture and the end-to-end streaming jobs.
* ``plans``      - ready-made jobs that read the stored tables of a data
  directory and return the result DataFrame.

Everything is expressed with Spark's own DataFrame API so Catalyst can
prune columns, push filters into the scan and plan partial aggregation.
"""

__version__ = "0.1.0"
