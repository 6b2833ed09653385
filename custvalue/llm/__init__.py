"""Preparation of text and embedding corpora for language-model training.

Operators take a ``DataFrame`` of documents (``doc_id``, ``text``; other columns are ignored)
and work partition by partition, so no task or driver ever holds the corpus:

* ``packing``       fills fixed-length training sequences with documents
* ``simhash``       groups near copies by fingerprint distance
* ``embeddings``    groups near-equal vectors by cosine
* ``token_files``   writes and reads compressed token ids with random access
* ``quality``, ``toxicity``  score documents with models trained on labelled ones
* ``token_counts``, ``pieces``  count tokens; encode and decode with a SentencePiece model
* ``fingerprints``  anchors of a text with their places, for matching edited copies and passages
* ``repeats``       removes long passages that occur elsewhere
* ``negatives``     finds vectors of other labels that are hard to tell from an anchor's own
* ``impacts``       finds the vectors with the highest inner products, exactly
* ``lexical``       ranks documents by the terms that they share with given texts

``jobs`` applies each operator to the tables of a data folder.
"""
