"""Structured Streaming jobs that keep counts and the published pairs current as files land."""

# Spark skips files that are older than the newest one by more than this, by default a week.  Late
# files count like any other, so the limit is put out of reach.
KEEP_FILES = "36500d"
