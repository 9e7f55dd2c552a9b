"""End-to-end jobs.  Each ``job(spark, data_dir)`` reads the raw tables in
``data_dir`` and returns its result; jobs that own a table also write it to the
shared tables folder (see :mod:`siteseries.session`)."""
