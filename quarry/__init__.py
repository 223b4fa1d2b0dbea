"""quarry: statistical table analyses expressed as Spark DataFrame jobs.

Sub-packages:

* ``sources``   -- reading the raw tables and workbook folders.
* ``functions`` -- column-expression builders (dates, item strings, math).
* ``operators`` -- reusable DataFrame operators (profiling, rules, clustering,
  PCA, naive Bayes, logistic regression, CHAID grouping, evaluation).
* ``plans``     -- the analyses themselves, one function per result table.
* ``streaming`` -- incremental versions of the ingest and rollup jobs.
"""

__version__ = "0.1.0"
