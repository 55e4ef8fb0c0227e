"""Tables maintained incrementally with Structured Streaming.

Rows may arrive days late and must not be dropped, so no job uses a watermark. Each job takes a streaming
DataFrame and a directory for its table and checkpoint, and resumes from that directory on restart.
"""
