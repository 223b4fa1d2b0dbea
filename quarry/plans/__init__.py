"""The analyses: one function per result table, each taking the session and
the folder that holds the input tables."""
