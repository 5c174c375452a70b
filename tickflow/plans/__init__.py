"""Jobs: each reads the stored tables under a data folder and runs one operator chain.

A job takes ``(spark, data_dir, ...)``; optional keyword parameters default
to the behaviour of the scheduled jobs (for example ``as_of`` defaults to the
newest stored tick, so reports are reproducible over a fixed data set).
"""
