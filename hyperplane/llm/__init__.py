"""Preparing text corpora for language-model training.

Each module holds one operator: a general function over DataFrames and, below
it, a job ``(spark, data_dir) -> DataFrame`` that applies it to a whole table of
a data folder (``documents``: doc_id, text, source, ...; ``pages``: page_id,
url, ...; ``labels``: doc_id, quality).

``token_shards``, ``bpe`` and ``packing`` keep their encoders in a Python worker's
memory from task to task.  Executors need this package for them: install it
there or pass it with ``spark-submit --py-files``.
"""
