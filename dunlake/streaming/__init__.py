"""Streaming jobs that incrementally update stored tables as calls, payments and snapshots arrive.

Records can be duplicated or arrive weeks late, and late data cannot be dropped, so no watermark could evict state.
State is therefore kept in stored tables rather than on the executors, and a batch reads only the affected partitions.
Results do not depend on arrival order or batch size, and an interrupted job resumes where it left off.
"""
