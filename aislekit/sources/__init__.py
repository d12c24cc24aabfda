"""Readers and writers: raw exports, layer tables, snapshots and clustered layouts."""
