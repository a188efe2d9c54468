"""Operations for preparing text and embeddings as training data.

Each module holds one operator with its own interface over DataFrames; ``queries``
applies them to the standard tables (``documents``, ``embeddings``, ``pages``, ...).
Nothing else in the library imports this subpackage.
"""
