"""Jobs of the regional study and of its stand-in data sets.

Functions named after a job take ``(spark, folder)``, read the raw tables
stored under ``folder`` and return a DataFrame; the ``*_rows`` and
``*_frame`` helpers take DataFrames and are what other code composes.
"""
