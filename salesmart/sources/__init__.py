"""Sources and sinks: the delivery log, delimited and raw text files, Parquet
layers and catalog tables."""
