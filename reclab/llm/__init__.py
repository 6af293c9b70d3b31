"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface, and the table job that applies it
to a data folder. ``corpus_pipeline.py`` at the top of the repository chains five of them.
"""

import sys

from pyspark import cloudpickle

# Tasks get this package's functions with the job, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
