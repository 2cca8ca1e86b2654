"""Contact scoring for outbound dialers: which client to call, on which number, and when to stop."""

import sys

from pyspark import cloudpickle

from ringrank.settings import DEFAULTS, Layer, Period, Settings, Weights

__all__ = ["DEFAULTS", "Layer", "Period", "Settings", "Weights"]

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
