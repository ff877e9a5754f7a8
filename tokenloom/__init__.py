"""tokenloom: corpus mixing and byte-level BPE tokenizer training as Spark jobs.

The package is organised by kind of work:

* ``functions``  - column expressions (text cleaning, byte alphabet, patterns)
* ``sources``    - reading corpora and stored tokenizer models, writing models
* ``operators``  - DataFrame-to-DataFrame operators (clean, mix, segment,
  train, encode, audit, pack)
* ``plans``      - whole jobs over a folder of tables, one function per job
* ``streaming``  - incremental admission of arriving documents
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
