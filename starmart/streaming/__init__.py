"""The loads as Structured Streaming jobs.

Lines, updates and payments can be years late and must still count, so there are no watermarks. What
a job has to remember lives in stored tables and not in the state store, which would otherwise grow
without bound and hold each busy key in one task.
"""
