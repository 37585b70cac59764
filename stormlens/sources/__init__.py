"""Readers and writers: raw feeds, CSV text exports, stored tables and models."""
