"""Operators that turn crawled text into training data for language models.

Each module holds one operator; ``queries`` applies them to the tables
``documents``, ``labels``, ``pages``, ``benchmark`` and ``conversations``.

* ``toxicity``        - scores texts with a classifier that ignores identity terms
* ``mixing``          - mixes sources to target weights by a low-discrepancy schedule
* ``tokens``          - counts tokens with a compiled finite-state transducer
* ``decontamination`` - finds benchmark items inside documents
* ``hosts``           - judges page addresses by rules and by host reputation
* ``simhash``         - links documents whose fingerprints differ in few bits
* ``repeats``         - removes long byte strings that occur more than once
* ``exact``           - keeps one document of every group of equal texts
* ``chat``            - formats conversations with typed parts and a loss mask
* ``language``        - identifies a page's language from several kinds of evidence
"""
