"""Preparing text corpora for language-model training, on Spark DataFrames.

Each module holds one operator that takes and returns DataFrames:

* ``repeated_passages`` - removes passages that an earlier document already has.
* ``spot_signatures``   - fingerprints of documents from chains of content words.
* ``pieces``            - SentencePiece encoding and decoding.
* ``token_files``       - token ids in compact word-aligned files.
* ``secret_ownership``  - finds secrets and tells copied examples from owned ones.
* ``compression_toxicity`` - scores toxicity by compressed length.
* ``frequent_lines``    - removes lines that many documents share.
* ``vector_tiles``      - links near-duplicate embeddings.
* ``gap_packing``       - packs documents into sequences of fixed length.
* ``shingle_tiles``     - links documents by the Jaccard likeness of their shingles.
* ``centroid_search``   - clusters embeddings around centroids, in exact integers.
* ``mixture_shards``    - deals rows into shards with the mixture of the whole table.
* ``merkle_manifest``   - a hash tree over a dataset, with a proof for each row.

``queries`` applies them to the tables ``documents``, ``labels`` and ``embeddings``.
"""
