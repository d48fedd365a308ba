"""Readers and writers: the transaction topic, the lake, the alert store and topic, Avro files."""
