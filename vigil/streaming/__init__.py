"""Structured Streaming jobs that keep the batch results current as files arrive.

Every job reads files with an explicit schema, keeps its progress in a
checkpoint folder, and only ever adds files: appended rows go through file
sinks, whose logs make a restart neither lose nor repeat rows, and running
summaries write each batch's current result into a new folder, of which
readers take the newest committed one.
"""
