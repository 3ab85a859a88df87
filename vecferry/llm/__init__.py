"""Jobs that prepare text corpora for training language models.

Every module holds one operator with its own parameters and a thin query function
``(spark, folder)`` that applies it to the tables of a corpus folder: ``documents``
(doc_id, text, lang, source), ``labels``, ``benchmark`` and ``conversations``.
"""
