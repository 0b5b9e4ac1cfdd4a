"""Readers and writers: Parquet tables, crawl stores, JSON dumps, CSV files, shapefiles and GeoJSON."""
