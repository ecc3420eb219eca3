"""Operators for preparing text corpora and embeddings at scale.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them to a folder of tables.  The rest of the library does
not depend on this subpackage.
"""
