"""Structured Streaming jobs over the feeds of survey forms, inspection reports and raw exports.

A job processes the available data and returns, or keeps polling at the ``follow`` interval if one is given. When
restarted with the same output directory, it resumes where it stopped. No job uses a watermark, so late data is
never dropped.
"""
