"""Readers and writers: Parquet input tables, CSV sources and exports, JSON reports and
versioned tables whose live version is swapped atomically."""
