"""Readers for staged tables, landing lines, lookup files, TSV files and JDBC tables."""
