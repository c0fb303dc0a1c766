"""Jobs for the shared folder of historical exports and extracts, whose files differ in header and encoding.

The jobs take lines with the ``archive_lines`` schema. ``sources.lines.read_lines`` reads a folder into that schema.
"""
