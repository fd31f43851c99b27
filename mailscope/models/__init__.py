"""Training, applying and evaluating phishing classifiers."""

from pyspark import cloudpickle

from mailscope.models import kernels

# Pickle the kernels by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(kernels)
