"""Operators that turn a large text corpus into training data for language models.

* Scanning: ``licenses``, ``pii`` and ``toxicity``.
* Deduplication: ``simhash``, ``suffix_dedup``, ``sentence_dedup`` and ``fingerprints``.
* Search: ``neighbours``.
* Dataset mixing and tokenisation: ``mixing`` and ``bpe``.

Per-document operators add their columns to the input, overwriting any with the same name.
Cross-document operators read only ``doc_id`` and ``text`` (or the columns listed in their docstring) and return a
new DataFrame. Null text is always treated as empty, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
