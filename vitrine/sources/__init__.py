"""Readers and writers: archives, operational tables, layers, JDBC and HTTP feeds."""
