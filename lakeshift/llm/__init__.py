"""Preparing text corpora for language-model training.

Every operator takes a ``documents`` table (``doc_id``, ``text``, ``lang``, ``source``
and any further columns) as a DataFrame and works on whole texts. The functions ending
in ``_query`` read a folder of Parquet tables and return the operator's digest.
"""
