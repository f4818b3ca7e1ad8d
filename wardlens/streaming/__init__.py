"""Structured Streaming jobs that incrementally update tables as sales arrive.

Each job returns a ``DataStreamWriter``: set a checkpoint and a trigger, or pass it to ``runner.run_available_now``.
No job uses a watermark, because sales can arrive years after their quarter and late data must not be dropped.
"""
