"""Preparation of text corpora for language-model training, on Spark.

Each module holds one operation with a general interface, and a short job
that applies it to the tables of a data folder:

* ``near_duplicates`` - groups of documents with nearly the same word shingles
* ``language``        - language of web pages from text, markup, address and host
* ``byte_pairs``      - byte-pair encoding and decoding of texts
* ``line_chunks``     - removal of multi-line passages that repeat across documents
* ``quality_model``   - quality score from document statistics
* ``archives``        - WARC archives with an index of their records
* ``quality_rules``   - cleaning line by line, and rejection of poor documents
* ``token_counts``    - token counts under a unigram tokenizer
* ``contamination``   - documents that hold passages of a benchmark
* ``ngram_model``     - log probability of texts under a smoothed n-gram model
* ``ranked_search``   - documents ranked for queries by the words they share
* ``repeated_strings`` - removal of byte strings that occur more than once
* ``vector_clusters`` - clusters of vectors in exact integers

Nothing else in the library imports this package.
"""
