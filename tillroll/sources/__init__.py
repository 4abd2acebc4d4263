"""Table readers, and the CSV, workbook and JDBC sources and sinks."""
