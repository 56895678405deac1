"""Readers and writers: raw tables, the sentence text export, keyed stores and
key-value exports."""
