"""Streaming jobs that incrementally update stored tables.

Late events are never dropped, so there are no watermarks, and the final tables do not depend on event order or batch
boundaries. A job restarted with the same output folder resumes from its checkpoint.
"""
