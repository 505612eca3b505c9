"""Streaming jobs that incrementally update tables from Bronze rows.

Each job processes the available data and stops; calling it again resumes from its checkpoint.
Duplicates and changes can arrive arbitrarily late, which a watermark cannot handle, so they are
resolved against the stored tables instead of streaming state.
"""
