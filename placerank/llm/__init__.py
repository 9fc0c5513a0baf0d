"""Operators that prepare a text corpus for training language models.

Each module holds one operator as functions of DataFrames plus a thin job of
``(spark, folder)`` that applies it to the tables of a folder:

* ``near_duplicates``   - groups of near-identical documents (MinHash).
* ``source_mixing``     - a mix of sources in given proportions.
* ``line_duplicates``   - lines that repeat earlier lines but for a word.
* ``toxicity``          - toxicity scores from the nearest labelled documents.
* ``vector_search``     - nearest neighbours by collision counting.
* ``quality_sampling``  - documents resampled towards a target text.
* ``token_shards``      - token ids in training order, in fixed-stride files.
* ``url_filter``        - exact url rules in a cascade of Bloom filters.
* ``secret_scan``       - credentials in texts, found through trigrams.
* ``benchmark_overlap`` - passages of test sets inside documents.
* ``similarity_join``   - exact groups of similar documents (token-group matrix).
* ``source_divergence`` - how the sources of a language differ in their words.
* ``conversation_repair`` - the cheapest edits that mend a conversation's turns.

``corpus_pipeline.py`` at the top of the repository chains five of them.
"""
