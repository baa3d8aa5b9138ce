"""Readers: text and CSV folders, topic streams, folder listings."""
