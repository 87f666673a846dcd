"""Turn raw stock, accounting and factor files into clean research panels with Spark."""

import sys

from pyspark import cloudpickle

from panelforge.datasets import FACTORS, FUNDAMENTALS, STOCKS, Dataset
from panelforge.settings import Settings, Windows

__all__ = ["FACTORS", "FUNDAMENTALS", "STOCKS", "Dataset", "Settings", "Windows"]

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
