"""Structured Streaming jobs that process files as they arrive in a table's directory.

By default, a job processes all available files and returns. Rerunning it with the same target resumes
from its checkpoint. Pass a ``Schedule`` with an interval to keep it running instead.

App data can arrive weeks late and must not be dropped, so these jobs set no watermark. Their state is
stored in tables, and each micro-batch reads only the part that it affects.
"""
