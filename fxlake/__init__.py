"""fxlake: a Spark-native lake for daily exchange rates and other keyed daily series.

The package turns landed CSV lines and JSON rate polls into clean fact tables and
threshold-versioned dimensions, derives analytics marts (daily change, volatility,
rankings, alerts, correlations, regime comparisons), checks data quality, exports
served tables, and chunks, embeds and searches knowledge-base documents.

Every transform is a lazy ``DataFrame -> DataFrame`` function; only readers,
writers and explicit guards run Spark actions.
"""

__version__ = "0.1.0"


def _ship_code_by_value() -> None:
    # Grouped-map and batch functions of this package run in Python workers. Pickling
    # them by value means executors need only PySpark, numpy and pandas installed,
    # not this package.
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_by_value()
