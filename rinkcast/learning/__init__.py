"""Distributed learners and the model grid used for forecasting."""

from pyspark import cloudpickle

import rinkcast

# Pickle functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(rinkcast)
