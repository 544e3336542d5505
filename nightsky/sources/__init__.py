"""Table schemas, feed parsers, file formats and the table catalog."""
