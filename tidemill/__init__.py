"""tidemill: DataFrame operators and Spark jobs for the tabular machine-learning lifecycle.

The package turns raw tables into checked, cleaned and encoded feature tables, trains and
evaluates MLlib models, answers run-history and model-registry questions, and scores and
monitors request logs, in batch and as Structured Streaming jobs.

Layout:
    sources/    reading and writing tables, parsing landing CSV lines and JSON payloads,
                synthetic table sources
    functions/  column expressions (text cleaning, calendar, formulas, hashing)
    operators/  DataFrame -> DataFrame building blocks (quality, cleaning, statistics,
                encoding, time series, models, metrics, run history, drift)
    plans/      end-to-end jobs, each a function of (spark, data_dir)
    streaming/  Structured Streaming jobs over the scoring log
"""

__version__ = "0.1.0"
