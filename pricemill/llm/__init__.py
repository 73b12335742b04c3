"""Text corpus preprocessing for language model training.

``quality``          filter out documents whose statistics are outliers for their language and source
``language_id``      detect the language of each text with character-level models
``licenses``         detect license notices and propagate them down a directory tree
``credentials``      detect secrets and their associated lower-confidence matches
``line_dedup``       deduplicate passages repeated across the corpus
``near_duplicates``  cluster near-duplicates by the Jaccard similarity of their word shingles
``decontamination``  detect benchmark items in documents
``chat``             format conversations with a loss mask
``token_files``      store token ids as Arrow files of fixed-length sequences
``packing``          pack documents into as few sequences as possible

``queries`` runs these operators on a directory of tables. Nothing else in the library depends on this package.
"""
