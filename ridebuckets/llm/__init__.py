"""Operators that turn a document corpus into language-model training data.

Each module holds one operator as a function from DataFrames to a DataFrame:

``forest``        nearest neighbours through a forest of sorted hash strings
``licences``      licence notices found by word-bigram similarity
``credentials``   credentials found through a trigram index
``simhash``       groups of near-duplicate documents
``language``      language identification by ranked n-gram profiles
``bpe``           byte-level BPE encoding and decoding of whole texts
``token_counts``  token counts per document
``chat``          chat rendering with a token-aligned loss mask
``quality``       repetition measures and n-gram likelihood-ratio filtering
``packing``       documents packed into fixed-length token sequences
``phrases``       phrases whose words belong together, by relational mining
``search``        the best documents for given texts, by matrix products
``copies``        exact copies of texts, combined step by step

``queries`` applies each of them to the tables of a folder.

Functions of this package that run inside tasks are sent to the executors with the job, so the
package itself need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
