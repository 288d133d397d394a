"""Readers and writers: tweet files, lookup tables, the hashtag export, result sinks."""
