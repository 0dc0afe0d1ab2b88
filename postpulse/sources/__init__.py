"""Sources and sinks: input tables, message logs, result stores and the folders that hold them."""
