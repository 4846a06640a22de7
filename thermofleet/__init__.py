"""thermofleet: Spark-native analytics for temperature and humidity sensor fleets.

The package is organised by layer:

* ``sources``   typed readers for the stored tables, raw ingest requests and log files;
* ``functions`` reusable column expressions (exact means, buckets, liveness, JSON numbers);
* ``operators`` DataFrame-to-DataFrame transformations, one module per domain;
* ``plans``     whole jobs that read inputs, run operators and write their outputs;
* ``streaming`` Structured Streaming forms of the ingest, alerting and access operators.

All timestamps are UTC instants; sessions should run with ``spark.sql.session.timeZone=UTC``
(``thermofleet.session.configure`` does this). Wall-clock time never enters a computation:
every time-relative operator takes an explicit ``as_of``.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python code that runs inside tasks (folds, state functions) is shipped with the task
# by value, so executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
