"""streamlens: web access-log and short-post analytics on Spark.

The package is a set of DataFrame-to-DataFrame operators and the jobs built
from them:

* ``functions``  column expressions (log-line grammar, UTF-16 lengths, epoch ticks)
* ``sources``    readers with declared schemas and the file sinks
* ``operators``  parsing, sliding-window counts, rankings, monitors, sessions, reports
* ``plans``      batch queries over a folder of tables, one function per query
* ``streaming``  Structured Streaming jobs with checkpoints and restart safety
"""

__version__ = "0.1.0"
