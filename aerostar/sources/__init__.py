"""Readers: lake objects, delimited text, stored feed responses and JDBC tables."""
