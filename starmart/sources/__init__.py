"""Sources and sinks: typed table reads, delimited text, JSON records, JDBC, publishing."""
