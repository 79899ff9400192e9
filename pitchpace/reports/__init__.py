"""Report and dashboard tables, built from gold tables without reading tracking frames."""
