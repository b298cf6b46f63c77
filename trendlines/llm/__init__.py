"""Preparing training text for language models: filters, copies, tokens, packing and search.

Every module here is one operator on a DataFrame of documents (``doc_id``,
``text`` and any further columns) or of vectors. Rows with a null text count
as empty texts unless an operator says otherwise.
"""
