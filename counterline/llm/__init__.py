"""Operators that turn raw documents, pages and conversations into training
data. Each module holds one operator; :mod:`counterline.llm.jobs` runs them
over a folder of tables."""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so executors need only
# PySpark, numpy, pyarrow and the library an operator names.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
