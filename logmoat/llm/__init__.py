"""Operators that prepare a text corpus for training language models.

=====================  =====================================================================
``quality``            Document quality scoring with a conditional random field over lines
``near_duplicates``    Near-duplicate clusters via fast similarity sketches and exact checks
``decontamination``    Benchmark matching within an edit distance, with pigeonhole filtering
``mixing``             Source mixing to target weights using Pareto order sampling
``token_files``        Token id storage in patched frame-of-reference (PFOR) blocks
``token_counts``       Token counts per document
``language_model``     Log probabilities under a probabilistic suffix tree
``licenses``           Licence detection by TF-IDF cosine, with directory inheritance
``url_filter``         URL allow and block rules, indexed by their rarest token
``top_k``              Exact inner-product search using three-phase uniform threshold (TPUT)
=====================  =====================================================================

``queries`` applies each operator to the tables defined in ``tables``. The rest of the library does
not depend on this package.
"""
