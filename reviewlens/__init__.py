"""reviewlens: review classification and decision-support analytics on Apache Spark.

The package is a set of functions from DataFrames to DataFrames:

* ``sources``    -- loading typed, semi-structured and JSON-feed review data, saving tables;
* ``functions``  -- the review tokenizer as a native Spark expression and a SQL function;
* ``operators``  -- Naive Bayes training and scoring, evaluation, row numbering, top-k,
                    latest-version merges and bounded-memory sketches;
* ``plans``      -- the jobs built from them: the two classifier presets end to end,
                    review-file checks and the pricing / regional revenue / large order queries;
* ``streaming``  -- Structured Streaming jobs over the review feed.
"""

__version__ = "0.1.0"
