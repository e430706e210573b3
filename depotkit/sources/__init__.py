"""Readers and writers: tables, dimension files, topics and JDBC."""
