"""fleetsleuth: Spark DataFrame jobs for forensic triage across a fleet of hosts.

The package turns collected evidence (file-system timelines, prefetch listings,
exported event logs, file inventories with contents, saved memory-analysis
reports) into tables and runs the triage questions an incident responder asks
over all hosts at once.

Layout:

* ``sources``   -- readers that turn evidence tables or folders into typed rows
* ``functions`` -- column expressions shared by the operators (patterns, parsing, hashing)
* ``operators`` -- DataFrame-in, DataFrame-out building blocks
* ``sinks``     -- writers for CSV, text, SequenceFile and dated JSON output
* ``plans``     -- complete jobs over a folder of evidence tables
* ``streaming`` -- Structured Streaming versions of the incremental jobs
"""

import sys as _sys

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialise this package's functions by value for Python workers.

    Executors then run the package's Arrow task functions without having the
    package installed; only PySpark, pyarrow and the standard library are
    needed there.
    """
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(_sys.modules[__name__])


_ship_by_value()
