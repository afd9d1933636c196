"""Job entry points that take input and output paths. Each is a command of ``python -m zonecast``.

A job writes to fixed subdirectories of its output path and never overwrites that path itself, so
other files there are preserved.
"""
