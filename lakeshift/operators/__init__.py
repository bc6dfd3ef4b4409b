"""DataFrame transformations, one per question the relocation job answers.

Each operator takes a :class:`lakeshift.sources.tables.Tables` accessor (or
DataFrames) plus parameters and returns a lazy DataFrame. Functions ending in
``_query`` take ``(spark, root)``, read the input tables under ``root`` and apply
the operator with its default parameters.
"""
