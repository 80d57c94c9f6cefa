"""Readers and writers: receiver tables, CSV files, feature stores, model bundles."""
