"""Incremental processing of landing files with Structured Streaming.

Raw lines arrive as files in a landing folder.  The cleaning stream applies the
rules to each batch, compares it with the stored lines of the months it touches, so
that a line which comes again is not stored again, and keeps cleaned lines, sums
by invoice and hour, and counts by rule.  A batch that is repeated after a failure adds
nothing twice.  Compaction merges what many batches have left, while the stream goes on.
"""
