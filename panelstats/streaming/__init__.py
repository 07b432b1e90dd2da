"""streaming."""

# Copied files keep old timestamps. By default a stream skips, without notice, files that are a
# week older than the newest one it has seen.
ANY_FILE_AGE = "36500d"
