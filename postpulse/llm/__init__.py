"""Operators that prepare a corpus for training language models.

Cleaning: ``toxicity``, ``url_filter``, ``secret_scan``, ``language_model``. Overlap detection: ``jaccard_join``,
``passages``, ``decontamination``, ``vector_search``. Tokens: ``token_counts``, ``packing``. ``queries`` applies each
to a folder of tables, and ``core`` contains shared utilities. Nothing else in the library depends on this package.
"""
