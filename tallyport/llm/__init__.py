"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator on DataFrames and one ready-made job over a folder of tables:

* ``secret_scan``  - credentials in texts, told apart by how many owners share them.
* ``toxicity``     - classifier chain over labelled categories.
* ``packing``      - token sequences of a fixed length, filled best-fit.
* ``vector_join``  - all vectors within a cosine similarity of each other.
* ``warc``         - web archives as a Spark data source, with revisit records for repeated payloads.
* ``near_dedup``   - near copies by MinHash with b-bit signatures.
* ``mixing``       - sources mixed to target weights.
* ``repeats``      - passages that repeat anywhere in the corpus, found in compressed text indexes.
* ``language``     - language spans of mixed-language texts.
* ``fingerprints`` - fingerprints that survive edits and shifts.

``scratch``, ``components`` and ``words`` are shared helpers.
"""
