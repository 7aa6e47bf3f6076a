"""Table readers and writers: declared-schema scans, partitioned sinks."""
