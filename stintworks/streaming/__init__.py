"""Streaming jobs that update tables as new files arrive.

No job uses a watermark, so late data is never dropped and results do not depend on arrival order,
batch size or restarts. Restarting a job with the same destination resumes it.
"""
