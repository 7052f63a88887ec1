"""Weekly retail sales series, backtests and forecasts for many series at once on Spark.

Every operator takes and returns Spark DataFrames. The heavy fact-table work (deduplication,
dimension joins, weekly sums) runs in the JVM; per-series model fits run as grouped
Arrow-batched pandas functions on executors, one group per series and model.
"""

from pyspark import cloudpickle

import tidecast as _self

# Grouped fit kernels live in this package; ship them to Python workers by value so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(_self)

__all__ = ["session"]
