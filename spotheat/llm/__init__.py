"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Text operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Vector operators take one with
``vec_id`` and ``vector`` columns.

``licenses``         detect licence notices with fuzzy matching
``language``         identify languages by compression
``near_duplicates``  group near-duplicate documents by shingle set similarity
``repeated_words``   remove word sequences that appear in an earlier document
``repeated_bytes``   remove repeated byte sequences using suffix arrays
``phrase_index``     run exact phrase and proximity searches
``decontamination``  measure overlap with a benchmark
``language_model``   score texts with a probabilistic suffix tree
``quality_rules``    apply quality rules and record failures in a bitmask ledger
``packing``          pack token streams into training sequences
``sharding``         store a corpus in shards and rebalance them
``top_k``            run exact top-k inner product search over vectors
``clustering``       assign vectors to their nearest centroid using a vantage-point tree
``whitening``        decorrelate vectors along their principal components

``corpus``, ``exchange``, ``components``, ``arrays``, ``words`` and ``vectors`` are shared utilities, and
``queries`` applies each operator to a folder of tables.
"""
