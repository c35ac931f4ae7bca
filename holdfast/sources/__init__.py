"""Readers and writers: input tables, provider payloads, landing folders and
the keyed table store."""
