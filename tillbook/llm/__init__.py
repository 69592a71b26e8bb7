"""Text corpus preprocessing for language model training.

``warc_files``, ``warc_captures``  reading and writing web archives, with one nested row per capture
``quality_rules``                  quality filter thresholds with a guaranteed bound on false rejections
``language_id``                    nearest-centroid language identification
``license_scan``                   license notice detection using each notice's rarest words
``simhash``, ``embedding_dedup``   near-duplicate clustering by text or by embedding
``kneser_ney``                     n-gram model training and per-document perplexity scoring
``mixing``, ``packing``            source mixing to target weights, and sequence packing
``units``                          the token units for mixing and packing: words or tokenizer IDs
``chat_format``                    formatting conversations as training text with a loss mask
``queries``                        predefined queries that run each of these over a directory of tables
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
