"""End-to-end jobs. Each ``*_job`` style function takes a session and a folder
of input tables and returns a DataFrame; the DataFrame-level building blocks
they combine are importable on their own."""
