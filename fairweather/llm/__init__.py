"""Operators that prepare a text corpus for language model training. See ``README.md`` in this package."""

from pyspark import cloudpickle

import fairweather

# Pickle this package by value, so executors need only the third-party libraries installed.
cloudpickle.register_pickle_by_value(fairweather)
