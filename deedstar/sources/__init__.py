"""Sources and sinks: CSV extracts, workbooks, saved enrichment output, JDBC."""
