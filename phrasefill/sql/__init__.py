"""Reference SQL (DuckDB dialect) stating what each query returns.

Each constant is a complete statement over the raw tables registered as views
under their own names (``ngram_records``, ``sentence_lines``, ...). The test
suite runs the Spark query and the statement on the same small tables and
compares the results as multisets. Shared pieces are common table expressions
joined into the statements below.
"""

from phrasefill.sql.statements import REFERENCE_SQL
