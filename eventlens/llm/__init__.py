"""Operators that turn a crawl into training data for language models.

Every operator takes and returns Spark DataFrames.  Work that Spark's own
functions cannot express (tokenizers, numpy models, rolling hashes) runs in
``mapInPandas``/``mapInArrow`` tasks on bounded batches; Spark does the
partitioning, joins and grouping.
"""
