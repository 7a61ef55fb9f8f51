"""Company credit-distress analytics on Spark.

The package turns raw credit inputs (long statement feeds, debt-registry answers,
bounced-cheque reports, macro series, vendor statement facts, saved web pages) into
a company-by-quarter panel of financial ratios, rule-based distress labels, leak-free
training sets, tree models and evaluation tables.  Every step is a DataFrame
transformation that Spark plans and distributes; nothing is gathered on the driver.

Layout:

* ``sources``   readers with fixed schemas, parsers for JSON bodies and HTML pages, sinks
* ``functions`` column expressions: guarded arithmetic, money text, account names, points
* ``operators`` DataFrame -> DataFrame building blocks (panel, ratios, quantiles, windows,
  signals, labels, splits, preprocessing, neighbours, resampling, models, metrics)
* ``plans``     end-to-end jobs that read a folder of tables and return a result
* ``streaming`` Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
