"""Operators for preparing text corpora that language models are trained on.

Quality scoring, near-duplicate and repeated-text removal, source mixing, sequence
packing, fingerprints, main-text extraction, licence lookup and nearest neighbours.
Each module holds one operator that takes DataFrames and column names;
:mod:`mailsift.llm.queries` applies them to the tables of a corpus folder.

Functions that run inside Python tasks are shipped by value, so executors need only
the third-party packages.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
