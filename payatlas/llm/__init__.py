"""Operators that turn raw documents and embeddings into training data for language models.

Documents have an integer `doc_id` and a `text`; embeddings have an integer `vec_id` and an
`embedding`. Operators that add columns overwrite input columns with the same names and pass all
other columns through, regardless of name.
"""

import sys

from pyspark import cloudpickle

# Serialize this package with each task, so executors need only its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
