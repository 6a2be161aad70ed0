"""Streaming jobs that incrementally update stored tables as files arrive.

Each job processes the available data and returns the current state of its table. Pass the same `output_dir` to
resume, or a `Pace` with `every` set to run continuously.

No job uses a watermark, because late messages must always be processed. State is kept in tables, and each
micro-batch writes only the rows that it changes.
"""
