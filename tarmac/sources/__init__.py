"""Sources and sinks: Parquet tables, text files, warehouse tables and message topics."""
