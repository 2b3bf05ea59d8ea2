"""Structured Streaming jobs. Each returns a stream writer; the caller sets a trigger and starts it.

No job uses a watermark, because corrections and missed deliveries arrive weeks late and must still be processed.
With ``free_form``, the jobs that read raw rows also accept dates and times whose format has to be inferred.
"""
