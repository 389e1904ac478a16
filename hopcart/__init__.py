"""hopcart: Spark jobs for a delivery marketplace.

Customers in neighborhoods order one product from one store.  An order is
quoted (goods price plus a delivery fee that grows with the number of links
between the customer's and the store's neighborhood), the customer approves or
declines, and approved orders are settled in sequence against each store's
stock.  Every job takes the caller's SparkSession and returns DataFrames.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside Python workers (grouped pandas
# functions, stateful stream functions) are shipped by value, so executors need
# no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
