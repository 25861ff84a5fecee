"""Operators that turn a raw text corpus into training data.

Each module holds one operator, usable on any DataFrame:

* ``ngram_join``     - documents linked by word n-gram Jaccard similarity
* ``token_files``    - token ids in compressed, checksummed blocks
* ``quality``        - supervised subword embeddings that score text quality
* ``toxicity``       - a weighted clause grammar that scores toxicity
* ``lattice``        - near-duplicate embeddings by E8 lattice hashing
* ``warc``           - web archives: writing, segment reassembly, revisits
* ``repeats``        - removal of passages that occur more than once
* ``decontaminate``  - benchmark passages inside documents
* ``mixing``         - repetition of documents towards source weights
* ``chat``           - chat templates with loss masks
* ``token_counts``   - token counts without tokenizing most words
* ``prefix_trie``    - conversations that begin alike, as a trie
* ``negatives``      - hard negatives for embedding training

``jobs`` applies them to a folder of tables. ``words``, ``batches`` and
``components`` are what several of them share.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so that executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
