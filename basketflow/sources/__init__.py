"""Readers and writers: raw text logs, columnar tables, headed text reports and the
feature store."""
