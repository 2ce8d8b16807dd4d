"""Sources and sinks: typed table readers, line files, Kafka topics, table writers."""
