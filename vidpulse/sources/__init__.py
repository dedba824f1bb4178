"""Readers and writers: tables, landed API replies, seed lists and the
channel topic."""
