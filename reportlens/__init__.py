"""reportlens: tag threat reports with ATT&CK-style tactics and techniques, on Spark.

The package is a set of ``DataFrame -> DataFrame`` functions.  The long table of
tags (one row per report and dictionary entry it mentions) sits in the middle;
the wide report table, navigator layers and prevalence figures are projections
of it.  Nothing is collected to the driver: the only broadcast inputs are the
term dictionary and other small lookups, and their size is checked first.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's functions to Python workers inside the pickled UDFs.

    Executors then need no copy of the package on their path, whatever their
    working directory.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
